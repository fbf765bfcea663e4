SELECT batch_id, row_no, col_no, count(*) AS n_pairs, avg(v) AS mean_coherence, min(v) AS min_coherence,
    avg((v >= 0.5)::INT) AS coherent_share
FROM product_pixels JOIN pair_requests USING (pair_id)
WHERE ramp = 'coherence' AND is_main AND v IS NOT NULL GROUP BY ALL
