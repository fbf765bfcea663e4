WITH passes AS (
    SELECT roi_id, relative_orbit, acq_date, list(granule_name ORDER BY granule_name) AS granules,
        first(orbit_file ORDER BY granule_name) IS NOT NULL AS is_precise
    FROM roi_matches m
    JOIN granule_days USING (granule_name)
    LEFT JOIN listed_days o ON o.satellite = m.satellite AND valid_day = strftime(name_date - 1, '%Y%m%d')
    GROUP BY roi_id, relative_orbit, acq_date
)
SELECT roi_id, relative_orbit, acq_date AS reference_date, lead(acq_date) OVER newest AS secondary_date,
    granules AS reference_granules, lead(granules) OVER newest AS secondary_granules,
    is_precise AND lead(is_precise) OVER newest AS use_precise
FROM passes
WINDOW newest AS (PARTITION BY roi_id, relative_orbit ORDER BY acq_date DESC)
QUALIFY row_number() OVER newest = 1 AND secondary_date IS NOT NULL
