SELECT * EXCLUDE (body), if(json_valid(body), body, NULL)::JSON AS collection
FROM inventory_files WHERE (collection ->> 'type') = 'FeatureCollection' AND json_type(collection, 'features') = 'ARRAY'
