WITH gaps AS (
    SELECT *, lead(acq_date) OVER (PARTITION BY relative_orbit, frame_number ORDER BY acq_date) - acq_date AS gap
    FROM (SELECT DISTINCT relative_orbit, frame_number, acq_date FROM dated_granules WHERE processing_level = 'SLC')
)
SELECT relative_orbit, frame_number, count(*) AS n_dates, min(gap)::INT AS min_gap_days, median(gap) AS median_gap_days,
    max(gap)::INT AS max_gap_days, first(acq_date ORDER BY gap DESC, acq_date) FILTER (gap > 0) AS outage_start,
    count(*) FILTER (gap > 12) AS n_long_gaps
FROM gaps WHERE frame_number IS NOT NULL GROUP BY relative_orbit, frame_number
