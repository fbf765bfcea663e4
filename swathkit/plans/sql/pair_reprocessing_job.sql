WITH sides AS (
    SELECT p.*, o.file_name AS orbit_file, o.created_at
    FROM inventory_passes p
    LEFT JOIN orbit_files o ON satellite = first_name[:3] AND serves_date = try_strptime(first_name[18:25], '%Y%m%d')::DATE
    QUALIFY row_number() OVER (PARTITION BY inventory_id, relative_orbit, acq_date ORDER BY line_no) = 1
), revised AS (
    SELECT pair_id, list_sort(list(DISTINCT f.granule_name)) AS names
    FROM valid_requests r
    JOIN inventory_features f ON f.inventory_id = r.inventory_id AND f.relative_orbit = r.relative_orbit
        AND f.acq_date IN (reference_date, secondary_date)
    JOIN scenes s ON s.granule_name = f.granule_name AND s.processing_date > submitted_at
    GROUP BY pair_id
)
SELECT pair_id, batch_id, a.orbit_file AS reference_orbit, b.orbit_file AS secondary_orbit,
    CASE WHEN a.orbit_file IS NULL OR b.orbit_file IS NULL THEN 'waiting'
        WHEN epoch(greatest(a.created_at, b.created_at)) > epoch(submitted_at) THEN 'new' ELSE 'unchanged' END AS orbit_status,
    coalesce(names, []) AS revised_granules, orbit_status = 'new' OR names IS NOT NULL AS redo
FROM valid_requests r
JOIN sides a ON a.inventory_id = r.inventory_id AND a.relative_orbit = r.relative_orbit AND a.acq_date = reference_date
JOIN sides b ON b.inventory_id = r.inventory_id AND b.relative_orbit = r.relative_orbit AND b.acq_date = secondary_date
LEFT JOIN revised USING (pair_id)
