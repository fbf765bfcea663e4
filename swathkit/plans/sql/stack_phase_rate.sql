SELECT batch_id, row_no, col_no, count(*) AS n_pairs, 365.25e0 * sum(p.v * d) / sum(d * d) AS rate
FROM (SELECT *, secondary_date - reference_date AS d FROM valid_requests)
JOIN product_pixels p USING (pair_id)
JOIN product_pixels c USING (pair_id, row_no, col_no)
WHERE d <> 0 AND p.ramp = 'phase' AND p.is_main AND p.v IS NOT NULL AND c.ramp = 'coherence' AND c.is_main
    AND c.v >= 0.25
GROUP BY batch_id, row_no, col_no
