WITH waits AS (
    SELECT granule_name, g.satellite, name_date, min(created_at)::DATE - name_date AS days
    FROM granule_days g LEFT JOIN orbit_files o ON o.satellite = g.satellite AND serves_date = name_date
    WHERE name_date IS NOT NULL GROUP BY granule_name, g.satellite, name_date
)
SELECT satellite, date_trunc('month', name_date)::DATE AS month_start, count(*) AS n_granules, count(days) AS n_served,
    avg(days) AS mean_wait_days, max(days)::INT AS max_wait_days,
    coalesce(list_sort(list(DISTINCT name_date) FILTER (days IS NULL)), []) AS missing_dates
FROM waits GROUP BY satellite, month_start
