SELECT granule_name, orbit_file, 'https://orbits.radar.example/aux_poeorb/' || orbit_file AS orbit_url,
    coalesce(n_candidates, 0) AS n_candidates
FROM granule_days g LEFT JOIN listed_days o ON o.satellite = g.satellite
    AND valid_day = strftime(name_date - 1, '%Y%m%d')
