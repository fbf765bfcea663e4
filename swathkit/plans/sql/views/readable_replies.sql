SELECT * EXCLUDE (body), json_extract(if(json_valid(body), body, NULL), '$[0]') AS records
FROM search_replies WHERE json_type(records) = 'ARRAY'
