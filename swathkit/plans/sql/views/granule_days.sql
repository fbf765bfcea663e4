-- Each granule with the satellite and the date in its name.
SELECT granule_name, granule_name[:3] AS satellite,
    if(regexp_full_match(granule_name[18:25], '[0-9]{8}'), try_strptime(granule_name[18:25], '%Y%m%d')::DATE,
        NULL) AS name_date,
    make_timestamp(epoch_us(min(processing_date))) AS first_published
FROM scenes GROUP BY granule_name
