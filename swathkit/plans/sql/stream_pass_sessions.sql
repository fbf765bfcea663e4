WITH starts AS (
    SELECT satellite, relative_orbit, scene_time AS first_time FROM dated_records
    QUALIFY coalesce(
        scene_time - lag(scene_time) OVER (PARTITION BY satellite, relative_orbit
            ORDER BY scene_time) > INTERVAL 30 SECOND, true)
)
SELECT r.satellite, r.relative_orbit, first_time, max(scene_time) AS last_time,
    count(DISTINCT granule_name) AS n_granules, min(acq_date) < max(acq_date) AS crosses_midnight
FROM dated_records r
ASOF JOIN starts s ON s.satellite = r.satellite AND s.relative_orbit = r.relative_orbit AND scene_time >= first_time
GROUP BY r.satellite, r.relative_orbit, first_time
