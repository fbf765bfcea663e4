SELECT count(*) AS n_frames, n_frames * 5 / 1000 AS archive_tb,
    count(DISTINCT granule_name) AS n_granules, n_granules * 5 / 1000 AS distinct_tb,
        count(DISTINCT acq_date) AS n_dates,
    coalesce(list_sort(list(DISTINCT relative_orbit)), []) AS orbits,
    coalesce(list_sort(list(DISTINCT platform) FILTER (platform IS NOT NULL)), []) AS platforms
FROM dated_records
