SELECT inventory_id, feature_no, granule_name, platform, relative_orbit, scene_time, acq_date, time_text[12:] AS utc,
    orbit_code, south, north, west, east
FROM inventory_features
