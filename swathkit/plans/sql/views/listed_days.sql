-- The first line of the orbit listing for each satellite and start of validity, both as written.
SELECT file_name[:3] AS satellite, file_name[43:50] AS valid_day, arg_min(file_name, line_no) AS orbit_file,
    count(*) AS n_candidates
FROM orbit_listing GROUP BY ALL
