WITH members AS (
    SELECT search_id, row_no, member.key AS property, member.value AS v
    FROM merged_searches, json_each(r) AS member
    WHERE member.key NOT IN ('relativeOrbit', 'sceneDateString', 'utc', 'orbitCode')
    UNION ALL
    SELECT search_id, row_no, unnest(['relativeOrbit', 'sceneDateString', 'utc', 'orbitCode']),
        unnest([to_json(relative_orbit), to_json(time_text[:10]), to_json(time_text[12:]), to_json(orbit_code)])
    FROM merged_searches
), typed AS (
    SELECT *, CASE json_type(v) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
    FROM members WHERE json_type(v) <> 'NULL'
)
SELECT search_id, row_no AS feature_no, property, kind AS json_type,
    if(kind IN ('array', 'object'), NULL, v ->> '$') AS value_text,
    CASE kind WHEN 'array' THEN json_array_length(v) WHEN 'object' THEN len(json_keys(v)) END::INT AS n_items
FROM typed
