WITH placed AS (
    SELECT *, CASE ramp
            WHEN 'coherence' THEN (v - 1e-5) / (1 - 1e-5)
            WHEN 'phase' THEN (v % 6.28e0 + if(v % 6.28e0 < 0, 6.28e0, 0)) / 6.28e0
            ELSE ln(if(v > 0, v, NULL)) / ln(1e5) END AS t,
        if(t IS NULL, NULL, least(greatest(floor(256 * t), 0), 255))::INT AS shade
    FROM product_pixels
)
SELECT pair_id, file_name, ramp, row_no, col_no, shade,
    coalesce(floor(255 * c.red), 0)::INT AS red, coalesce(floor(255 * c.green), 0)::INT AS green,
    coalesce(floor(255 * c.blue), 0)::INT AS blue, if(shade IS NULL, 0, 255) AS alpha
FROM placed LEFT JOIN color_ramps c USING (ramp, shade)
