SELECT granule_name, satellite, name_date, string_split(download_url, '/')[-1] AS url_name,
    coalesce(satellite IN ('S1A', 'S1B') AND platform = 'Sentinel-' || satellite[2:], false) AS platform_agrees,
    coalesce(acq_date = name_date, false) AS date_agrees, coalesce(file_name = url_name, false) AS file_agrees
FROM latest_scenes JOIN granule_days USING (granule_name, satellite)
