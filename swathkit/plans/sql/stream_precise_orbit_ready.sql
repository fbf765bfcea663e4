SELECT granule_name, first_published, file_name AS orbit_file,
    if(file_name IS NULL, NULL, greatest(first_published, created_at)) AS ready_at
FROM granule_days g LEFT JOIN orbit_files o ON o.satellite = g.satellite AND serves_date = name_date
QUALIFY row_number() OVER (PARTITION BY granule_name ORDER BY created_at, file_name) = 1
