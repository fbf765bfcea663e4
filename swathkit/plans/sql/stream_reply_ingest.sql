SELECT granule_name, make_timestamp(epoch_us(min(fetched_at))) AS first_seen,
    make_timestamp(epoch_us(max(fetched_at))) AS last_seen, count(*) AS n_records,
    last(download_url ORDER BY fetched_at, reply_id, record_no) AS download_url
FROM reply_records WHERE is_valid GROUP BY granule_name
