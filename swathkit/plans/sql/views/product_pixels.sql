-- One row per sample; v is null unless the sample is finite.
SELECT * EXCLUDE (written), if(isfinite(written), written::DOUBLE, NULL) AS v
FROM (
    SELECT pair_id, file_name, ramp, is_main, row_no, generate_subscripts(samples, 1)::INT - 1 AS col_no,
        unnest(samples) AS written
    FROM distinct_lines
)
