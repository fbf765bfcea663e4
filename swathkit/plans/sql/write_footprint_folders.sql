SELECT relative_orbit, acq_date, relative_orbit || '/' || acq_date || '.geojson' AS file_path, count(*) AS n_features,
    count(download_url) AS n_urls, list(granule_name ORDER BY granule_name) AS granule_names
FROM dated_granules WHERE has_footprint GROUP BY relative_orbit, acq_date
