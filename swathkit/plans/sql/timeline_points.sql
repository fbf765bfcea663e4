SELECT inventory_id, feature_no, scene_time, relative_orbit, orbit_code,
    if(n_orbits = 1, 0, orbit_code / (n_orbits - 1)) AS palette_pos,
    if(flight_direction = 'ASCENDING', 'Asc S1', 'Dsc S1') || platform[-1] AS series
FROM inventory_features
WHERE flight_direction IN ('ASCENDING', 'DESCENDING') AND platform IN ('Sentinel-1A', 'Sentinel-1B')
