WITH tasks AS (
    SELECT batch_id, inventory_id, relative_orbit, reference_date, secondary_date, count(*) AS n_requests,
        last(pair_id ORDER BY submitted_at, pair_id) AS last_id, last(gbox ORDER BY submitted_at, pair_id) AS box,
        bool_or(pair_id IN (SELECT pair_id FROM distinct_lines WHERE ramp = 'phase')) AS finished
    FROM valid_requests GROUP BY ALL
)
SELECT batch_id, (row_number() OVER (batch ORDER BY reference_date, secondary_date, last_id) - 1)::INT AS array_index,
    last_id AS pair_id, (count(*) OVER batch)::INT AS array_size,
    strftime(reference_date, 'int-%Y%m%d-') || strftime(secondary_date, '%Y%m%d') AS folder, n_requests,
    bool_and(coalesce(len(box), 0) = 4) OVER batch AND count(DISTINCT box) OVER batch = 1 AS common_grid, finished
FROM tasks WINDOW batch AS (PARTITION BY batch_id)
