WITH extents AS (
    SELECT pair_id, file_name, count(*)::INT AS n_lines, coalesce(max(len(samples)), 0)::INT AS n_cols,
        min(north - step_deg) AS south, max(north) AS north, min(west) AS west,
        max(west + step_deg * coalesce(len(samples), 0)) AS east
    FROM distinct_lines GROUP BY pair_id, file_name
), measured AS (
    SELECT pair_id, file_name, count(v) AS n, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
    FROM product_pixels GROUP BY pair_id, file_name
)
SELECT e.*, list_min(days) AS start_date, list_max(days) AS end_date, coalesce(n, 0) AS n_finite,
    min_value, max_value, mean_value
FROM extents e LEFT JOIN measured USING (pair_id, file_name) LEFT JOIN valid_requests USING (pair_id)
