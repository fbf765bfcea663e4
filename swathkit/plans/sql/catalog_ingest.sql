WITH checked AS (
    SELECT granule_name, make_timestamp(epoch_us(processing_date)) AS published, count(*) AS n_copies,
        relative_orbit, scene_time, acq_date,
        CASE WHEN scene_time IS NULL THEN 'bad_date' WHEN relative_orbit IS NULL THEN 'bad_orbit'
            WHEN NOT has_footprint THEN 'bad_footprint' END AS reject_reason
    FROM typed_scenes GROUP BY ALL
)
SELECT granule_name, published AS processing_date, n_copies, reject_reason, relative_orbit, scene_time, acq_date,
    strftime(scene_time, '%H:%M:%S') AS utc, (dense_rank() OVER (ORDER BY relative_orbit) - 1)::INT AS orbit_code
FROM checked WHERE reject_reason IS NULL
UNION ALL
SELECT granule_name, published, n_copies, reject_reason, NULL, NULL, NULL, NULL, NULL
FROM checked WHERE reject_reason IS NOT NULL
