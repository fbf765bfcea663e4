SELECT pair_id, file_name, factor, row_no // factor AS block_row, col_no // factor AS block_col, count(*) AS n_samples,
    avg(v) AS mean_value
FROM (SELECT *, unnest([2, 4, 8]) AS factor FROM product_pixels WHERE v IS NOT NULL)
GROUP BY ALL
