-- The records of any version that a search of each box can return.
SELECT h.south, h.north, h.west, h.east, s.*, s.processing_date = newest.processing_date AS is_latest
FROM (SELECT DISTINCT * FROM dated_records) s
JOIN box_hits h USING (footprint)
JOIN latest_scenes newest USING (granule_name)
WHERE s.processing_level = 'SLC' AND s.platform IN ('Sentinel-1A', 'Sentinel-1B')
