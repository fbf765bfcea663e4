SELECT inventory_id, relative_orbit, acq_date, list(download_url ORDER BY feature_no) AS urls,
    first(url_name ORDER BY feature_no) AS first_name
FROM inventory_features GROUP BY ALL
