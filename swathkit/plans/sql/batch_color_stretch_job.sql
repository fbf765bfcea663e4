WITH usable AS (
    SELECT pair_id, file_name, batch_id, ramp, v FROM product_pixels JOIN pair_requests USING (pair_id)
    WHERE v IS NOT NULL AND (ramp <> 'amplitude' OR v > 0)
), limits AS (
    SELECT batch_id, ramp, ascending[(len(ascending) + 49) // 50] AS vmin, ascending[(49 * len(ascending) + 49) // 50] AS vmax
    FROM (SELECT batch_id, ramp, list(v ORDER BY v) AS ascending FROM usable GROUP BY ALL)
), shaded AS (
    SELECT *, least(greatest(floor(256 * CASE
        WHEN ramp = 'phase' THEN (v % 6.28e0 + if(v % 6.28e0 < 0, 6.28e0, 0)) / 6.28e0
        WHEN vmin = vmax THEN 0
        WHEN ramp = 'coherence' THEN (v - vmin) / (vmax - vmin)
        ELSE ln(v / vmin) / ln(vmax / vmin) END), 0), 255)::INT AS shade
    FROM usable JOIN limits USING (batch_id, ramp)
), totals AS (
    SELECT pair_id, file_name, [count(*), count_if(v < vmin OR v > vmax),
        sum(floor(255 * red)), sum(floor(255 * green)), sum(floor(255 * blue))]::BIGINT[] AS sums
    FROM shaded JOIN color_ramps USING (ramp, shade) GROUP BY ALL
)
SELECT pair_id, file_name, batch_id, ramp, vmin, vmax, coalesce(sums[1], 0) AS n_colored, coalesce(sums[2], 0) AS n_outside,
    coalesce(sums[3], 0) AS sum_red, coalesce(sums[4], 0) AS sum_green, coalesce(sums[5], 0) AS sum_blue
FROM (SELECT DISTINCT pair_id, file_name, ramp FROM distinct_lines) JOIN pair_requests USING (pair_id)
LEFT JOIN limits USING (batch_id, ramp) LEFT JOIN totals USING (pair_id, file_name)
