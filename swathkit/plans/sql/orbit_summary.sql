SELECT relative_orbit, min(acq_date) AS start_date, max(acq_date) AS stop_date, count(DISTINCT acq_date) AS n_dates,
    count(*) AS n_frames, any_value(flight_direction ORDER BY scene_date, granule_name, processing_date) AS direction,
    min(scene_date)[12:] AS utc
FROM dated_records GROUP BY relative_orbit
