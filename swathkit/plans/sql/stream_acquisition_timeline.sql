SELECT relative_orbit, acq_date, count(DISTINCT granule_name) AS n_granules,
    make_timestamp(epoch_us(min(processing_date))) AS first_published,
    coalesce(acq_date - lag(acq_date) OVER (PARTITION BY relative_orbit ORDER BY acq_date), 0)::SMALLINT AS gap_days
FROM dated_records GROUP BY relative_orbit, acq_date
