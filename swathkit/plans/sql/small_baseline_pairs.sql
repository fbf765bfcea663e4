WITH kept AS (
    SELECT * FROM dated_granules WHERE processing_level = 'SLC' AND beam_mode = 'IW' AND isfinite(baseline_perp)
    QUALIFY row_number() OVER (
        PARTITION BY relative_orbit, frame_number, acq_date ORDER BY processing_date DESC, granule_name DESC) = 1
)
SELECT a.granule_name AS reference_granule, b.granule_name AS secondary_granule, relative_orbit, frame_number,
    (a.acq_date - b.acq_date)::INT AS span_days, a.baseline_perp - b.baseline_perp AS baseline_m
FROM kept a JOIN kept b USING (relative_orbit, frame_number)
WHERE span_days BETWEEN 1 AND 48 AND abs(baseline_m) <= 100
