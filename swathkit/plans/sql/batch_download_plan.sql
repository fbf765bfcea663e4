SELECT batch_id, download_url, count(DISTINCT pair_id) AS n_pairs, min(pair_id) AS first_pair_id,
    max(pair_id) AS last_pair_id, 5 * (n_pairs - 1) AS saved_gb, 5 * count(*) OVER (PARTITION BY batch_id) AS batch_gb
FROM valid_requests JOIN inventory_features USING (inventory_id, relative_orbit)
WHERE acq_date IN (reference_date, secondary_date)
GROUP BY batch_id, download_url
