WITH resolved AS (
    SELECT batch_id, submitted_at, if(fault IS NULL, len(a.urls) + len(b.urls), NULL) AS n_urls
    FROM checked_requests r
    LEFT JOIN inventory_passes a
        ON a.inventory_id = r.inventory_id AND a.relative_orbit = r.relative_orbit AND a.acq_date = reference_date
    LEFT JOIN inventory_passes b
        ON b.inventory_id = r.inventory_id AND b.relative_orbit = r.relative_orbit AND b.acq_date = secondary_date
)
SELECT batch_id, count(*) AS n_requests, count(n_urls) AS n_ready, coalesce(sum(n_urls), 0)::BIGINT AS n_scene_urls,
    make_timestamp(epoch_us(max(submitted_at))) AS last_submitted
FROM resolved GROUP BY batch_id
