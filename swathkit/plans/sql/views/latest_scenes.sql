SELECT * FROM typed_scenes QUALIFY row_number() OVER (PARTITION BY granule_name ORDER BY processing_date DESC) = 1
