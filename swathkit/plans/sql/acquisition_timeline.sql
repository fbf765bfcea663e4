SELECT relative_orbit, acq_date, first(platform ORDER BY granule_name, processing_date) AS platform,
    coalesce(acq_date - lag(acq_date) OVER (PARTITION BY relative_orbit ORDER BY acq_date), 0)::SMALLINT AS gap_days,
    count(*) AS n_frames
FROM dated_records GROUP BY relative_orbit, acq_date
