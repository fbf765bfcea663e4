WITH parsed AS (
    SELECT *, [if(regexp_full_match(d, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}'),
                  try_strptime(translate(d, '-/', ''), '%Y%m%d')::DATE, NULL)
                      FOR d IN [reference_date, secondary_date]] AS days,
        if(regexp_full_match(relative_orbit, '[0-9]{1,3}'), try_cast(relative_orbit AS INT), NULL) AS orbit
    FROM pair_requests
)
SELECT * REPLACE (orbit AS relative_orbit, days[1] AS reference_date, days[2] AS secondary_date),
    CASE WHEN orbit IS NULL THEN 'bad_orbit'
        WHEN days[1] IS NULL OR days[2] IS NULL THEN 'bad_date'
        WHEN len(swaths) > len([s FOR s IN swaths IF s BETWEEN 1 AND 3])
            OR len(roi) > 0 AND (len(roi) <> 4 OR len([v FOR v IN roi IF isfinite(v)]) <> 4)
            OR len(gbox) > 0 AND (len(gbox) <> 4 OR len([v FOR v IN gbox IF isfinite(v)]) <> 4) THEN 'bad_option'
    END AS fault
FROM parsed
