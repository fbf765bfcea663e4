-- The well-formed lines of the orbit listing.
SELECT line_no, file_name, file_name[:3] AS satellite,
    try_strptime(file_name[26:40], '%Y%m%dT%H%M%S') AS created_at,
    try_strptime(file_name[43:57], '%Y%m%dT%H%M%S') AS valid_from,
    try_strptime(file_name[59:73], '%Y%m%dT%H%M%S') AS valid_to,
    valid_from::DATE + 1 AS serves_date
FROM orbit_listing
WHERE regexp_full_match(file_name, 'S1[AB]_OPER_AUX_POEORB_OPOD_\d{8}T\d{6}_V\d{8}T\d{6}_\d{8}T\d{6}\.EOF')
    AND created_at IS NOT NULL AND valid_from IS NOT NULL AND valid_to IS NOT NULL
