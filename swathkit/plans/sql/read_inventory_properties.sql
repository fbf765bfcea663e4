WITH written AS (
    SELECT inventory_id, unnest(features) AS f, generate_subscripts(features, 1)::INT - 1 AS feature_no
    FROM (SELECT inventory_id, (collection -> 'features')::JSON[] AS features FROM readable_inventories)
), valid AS (
    SELECT inventory_id, feature_no, f -> 'properties' AS properties
    FROM written SEMI JOIN inventory_features USING (inventory_id, feature_no)
), typed AS (
    SELECT inventory_id, feature_no, member.key AS property, member.value AS v,
        CASE json_type(v) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
    FROM valid, json_each(properties) AS member WHERE json_type(member.value) <> 'NULL'
)
SELECT inventory_id, feature_no, property, kind AS json_type,
    if(kind IN ('array', 'object'), NULL, v ->> '$') AS value_text,
    CASE kind WHEN 'array' THEN json_array_length(v) WHEN 'object' THEN len(json_keys(v)) END::INT AS n_items
FROM typed
