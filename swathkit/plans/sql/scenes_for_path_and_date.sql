SELECT relative_orbit, acq_date, count(granule_name) AS n_scenes,
    coalesce(list(file_name ORDER BY granule_name) FILTER (file_name IS NOT NULL), []) AS file_names,
    coalesce(list(download_url ORDER BY granule_name) FILTER (download_url IS NOT NULL), []) AS download_urls
FROM (SELECT DISTINCT relative_orbit, unnest(days) AS acq_date FROM valid_requests)
LEFT JOIN (SELECT * FROM dated_granules WHERE processing_level = 'SLC') USING (relative_orbit, acq_date)
GROUP BY relative_orbit, acq_date
