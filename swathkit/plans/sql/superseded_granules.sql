SELECT granule_name, first(granule_name) OVER acquisition AS replaced_by, count(*) OVER acquisition AS n_in_group
FROM dated_granules
WHERE processing_level IS NOT NULL AND beam_mode IS NOT NULL AND frame_number IS NOT NULL
WINDOW acquisition AS (
    PARTITION BY satellite, processing_level, beam_mode, frame_number, scene_date, relative_orbit
    ORDER BY processing_date DESC, granule_name DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY granule_name <> replaced_by
