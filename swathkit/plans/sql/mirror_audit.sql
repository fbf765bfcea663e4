WITH sized AS (
    SELECT m.*, granule_name, if(s.size_bytes > 0, s.size_bytes, NULL) AS expected_bytes
    FROM mirror_objects m LEFT JOIN latest_scenes s ON granule_name || '.zip' = object_key
)
SELECT object_key,
    CASE WHEN granule_name IS NULL THEN 'orphan' WHEN expected_bytes IS NULL THEN 'unknown_size'
        WHEN size_bytes = expected_bytes THEN 'complete' WHEN size_bytes < expected_bytes THEN 'short'
        ELSE 'oversized' END AS status,
    expected_bytes,
    (SELECT count(DISTINCT inventory_id) FROM inventory_features WHERE url_name = object_key) AS n_inventories
FROM sized
