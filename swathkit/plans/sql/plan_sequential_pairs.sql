WITH dates AS (
    SELECT inventory_id, relative_orbit, acq_date, list(granule_name) AS granules,
        row_number() OVER (PARTITION BY inventory_id, relative_orbit ORDER BY acq_date) AS date_no
    FROM inventory_features GROUP BY inventory_id, relative_orbit, acq_date
)
SELECT inventory_id, relative_orbit, a.acq_date AS reference_date, b.acq_date AS secondary_date,
    (a.date_no - b.date_no)::INT AS step, (a.acq_date - b.acq_date)::INT AS span_days,
    len(list_distinct(a.granules || b.granules)) AS n_scenes,
    EXISTS (
        SELECT 1 FROM valid_requests r
        WHERE r.inventory_id = a.inventory_id AND r.relative_orbit = a.relative_orbit
            AND list_sort(r.days) = [b.acq_date, a.acq_date]
    ) AS requested
FROM dates a JOIN dates b USING (inventory_id, relative_orbit)
WHERE a.date_no - b.date_no BETWEEN 1 AND 3
