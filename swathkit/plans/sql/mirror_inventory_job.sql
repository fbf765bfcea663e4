WITH wanted AS (
    SELECT url_name AS object_key, min(download_url) AS url, count(DISTINCT inventory_id) AS n_inventories
    FROM inventory_features GROUP BY url_name
)
SELECT object_key, url AS download_url, n_inventories, if(s.size_bytes > 0, s.size_bytes, NULL) AS expected_bytes,
    m.size_bytes AS stored_bytes,
    CASE WHEN stored_bytes IS NULL THEN 'fetch' WHEN stored_bytes < expected_bytes THEN 'resume'
        ELSE 'skip' END AS action,
    CASE action WHEN 'fetch' THEN expected_bytes WHEN 'resume' THEN expected_bytes - stored_bytes
        ELSE 0 END AS bytes_to_move
FROM wanted
LEFT JOIN mirror_objects m USING (object_key)
LEFT JOIN latest_scenes s ON granule_name || '.zip' = object_key
