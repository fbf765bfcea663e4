SELECT granule_name, download_url, relative_orbit, scene_date[:10] AS scene_date_string, scene_date[12:] AS utc,
    (dense_rank() OVER (ORDER BY relative_orbit) - 1)::INT AS orbit_code,
    if(footprint LIKE 'MULTI%', 'MultiPolygon', 'Polygon') AS geometry_type,
    len(string_split(footprint, ','))::INT AS n_positions
FROM dated_granules WHERE has_footprint
