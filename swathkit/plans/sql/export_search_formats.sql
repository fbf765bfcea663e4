WITH formats AS (
    SELECT DISTINCT roi_id, unnest(export_formats) AS export_format FROM valid_rois
), wanted AS (
    SELECT *, unnest(['SA', 'SB']) AS code FROM formats WHERE export_format IN ('csv', 'kml', 'metalink')
)
SELECT w.roi_id, code AS satellite, export_format, 'query_' || code || '.' || export_format AS file_name,
    count(granule_name) AS n_scenes, min(granule_name) AS first_granule, max(granule_name) AS last_granule
FROM wanted w LEFT JOIN roi_matches m ON m.roi_id = w.roi_id AND m.platform = 'Sentinel-1' || code[2]
GROUP BY w.roi_id, code, export_format
