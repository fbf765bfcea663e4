SELECT granule_name, make_timestamp(epoch_us(s.processing_date)) AS processing_date, first_published, download_url,
    scene_date, relative_orbit, size_bytes
FROM scenes s JOIN granule_days USING (granule_name)
QUALIFY row_number() OVER (PARTITION BY granule_name ORDER BY s.processing_date DESC) = 1
