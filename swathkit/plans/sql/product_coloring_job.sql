SELECT pair_id, file_name, ramp, count(col_no) AS n_pixels, count(col_no) - count(shade) AS n_nodata,
    coalesce(sum(red), 0)::BIGINT AS sum_red, coalesce(sum(green), 0)::BIGINT AS sum_green,
    coalesce(sum(blue), 0)::BIGINT AS sum_blue
FROM distinct_lines LEFT JOIN colored_pixels USING (pair_id, file_name, ramp, row_no)
GROUP BY pair_id, file_name, ramp
