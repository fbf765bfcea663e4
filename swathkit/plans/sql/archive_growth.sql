WITH granules AS (
    SELECT *, date_trunc('month', acq_date)::DATE AS month_start
    FROM latest_scenes WHERE processing_level = 'SLC' AND acq_date IS NOT NULL
), months AS (
    SELECT satellite, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM granules GROUP BY satellite
)
SELECT satellite, month_start, count(granule_name) AS n_granules,
    coalesce(sum(size_bytes) FILTER (size_bytes > 0), 0)::BIGINT AS known_bytes,
    count(granule_name) FILTER (coalesce(size_bytes, 0) <= 0) AS n_unsized,
    sum(count(granule_name)) OVER (PARTITION BY satellite ORDER BY month_start) * 5 / 1000 AS total_tb
FROM months LEFT JOIN granules USING (satellite, month_start) GROUP BY satellite, month_start
