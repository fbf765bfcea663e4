WITH written AS (
    SELECT * EXCLUDE (records), unnest(records::JSON[]) AS r,
        generate_subscripts(records::JSON[], 1)::INT - 1 AS record_no
    FROM readable_replies
)
SELECT *, r ->> 'granuleName' AS granule_name, r ->> 'downloadUrl' AS download_url,
    r ->> 'platform' AS platform, r ->> 'flightDirection' AS flight_direction,
    r ->> 'relativeOrbit' AS orbit_text, r ->> 'sceneDate' AS time_text, r ->> 'processingDate' AS version_text,
    if(regexp_full_match(orbit_text, '[0-9]{1,3}'), try_cast(orbit_text AS INT), NULL) AS relative_orbit,
    if(try_cast(time_text AS TIMESTAMP_S)::VARCHAR = time_text, try_cast(time_text AS TIMESTAMP), NULL) AS scene_time,
    if(try_cast(version_text AS TIMESTAMP_S)::VARCHAR = version_text, try_cast(version_text AS TIMESTAMP),
        NULL) AS processing_date,
    if(json_type(r, 'browse') = 'ARRAY', json_array_length(r, 'browse')::INT, NULL) AS n_browse,
    granule_name IS NOT NULL AND download_url IS NOT NULL AND relative_orbit IS NOT NULL AND scene_time IS NOT NULL
        AND regexp_full_match(coalesce(r ->> 'stringFootprint', ''),
            'POLYGON *\( *\([^()]+\) *\)|MULTIPOLYGON *\(.*\) *\) *\)')
        AS is_valid
FROM written
