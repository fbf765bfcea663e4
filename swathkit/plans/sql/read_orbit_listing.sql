SELECT *, line_no = min(line_no) OVER (PARTITION BY satellite, serves_date) AS is_first FROM orbit_files
