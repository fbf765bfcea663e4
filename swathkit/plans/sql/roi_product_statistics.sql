WITH centres AS (
    SELECT pair_id, file_name, v, west + (col_no + 0.5e0) * step_deg AS x, north - 0.5e0 * step_deg AS y
    FROM product_pixels JOIN distinct_lines USING (pair_id, file_name, row_no)
)
SELECT roi_id, pair_id, file_name, reference_date, secondary_date, count(*) AS n_pixels, count(v) AS n_finite,
    min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM centres JOIN valid_rois ON x BETWEEN west AND east AND y BETWEEN south AND north
LEFT JOIN valid_requests USING (pair_id)
GROUP BY ALL
