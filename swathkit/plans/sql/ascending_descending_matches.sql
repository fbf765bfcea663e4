WITH passes AS (SELECT DISTINCT roi_id, relative_orbit, acq_date, flight_direction FROM roi_matches)
SELECT a.roi_id, a.relative_orbit AS asc_orbit, a.acq_date AS asc_date, d.relative_orbit AS desc_orbit,
    d.acq_date AS desc_date, (d.acq_date - a.acq_date)::INT AS offset_days
FROM passes a
LEFT JOIN passes d ON d.roi_id = a.roi_id AND d.flight_direction = 'DESCENDING' AND abs(d.acq_date - a.acq_date) <= 12
WHERE a.flight_direction = 'ASCENDING'
QUALIFY row_number() OVER (PARTITION BY a.roi_id, asc_orbit, asc_date ORDER BY abs(offset_days), desc_date,
    desc_orbit) = 1
