-- Every catalog record with its orbit and time parsed; they are null where invalid.
SELECT * REPLACE (if(regexp_full_match(s.relative_orbit, '[0-9]{1,3}'), try_cast(s.relative_orbit AS INT),
    NULL) AS relative_orbit),
    if(strftime(try_cast(scene_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = scene_date,
       try_cast(scene_date AS TIMESTAMP), NULL) AS scene_time,
    scene_time::DATE AS acq_date,
    granule_name[:3] AS satellite,
    coalesce(regexp_full_match(footprint, 'POLYGON *\( *\([^()]+\) *\)|MULTIPOLYGON *\(.*\) *\) *\)'),
        false) AS has_footprint
FROM scenes s
