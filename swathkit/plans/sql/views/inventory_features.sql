-- The valid features of the readable inventories.
WITH written AS (
    SELECT inventory_id, unnest(features) AS f, generate_subscripts(features, 1)::INT - 1 AS feature_no
    FROM (SELECT inventory_id, (collection -> 'features')::JSON[] AS features FROM readable_inventories)
), typed AS (
    SELECT inventory_id, feature_no,
        f ->> '$.properties.granuleName' AS granule_name, f ->> '$.properties.downloadUrl' AS download_url,
        f ->> '$.properties.platform' AS platform, f ->> '$.properties.flightDirection' AS flight_direction,
        f ->> '$.properties.relativeOrbit' AS orbit_text, f ->> '$.properties.sceneDate' AS time_text,
        if(regexp_full_match(orbit_text, '[0-9]{1,3}'), try_cast(orbit_text AS INT), NULL) AS relative_orbit,
        if(try_cast(time_text AS TIMESTAMP_S)::VARCHAR = time_text, try_cast(time_text AS TIMESTAMP),
            NULL) AS scene_time,
        CASE f ->> '$.geometry.type'
            WHEN 'Polygon' THEN flatten(try_cast(f -> '$.geometry.coordinates' AS DOUBLE[][][]))
            WHEN 'MultiPolygon' THEN flatten(flatten(try_cast(f -> '$.geometry.coordinates' AS DOUBLE[][][][])))
        END AS positions
    FROM written
)
SELECT *, scene_time::DATE AS acq_date, string_split(download_url, '/')[-1] AS url_name,
    list_min([p[2] FOR p IN positions]) AS south, list_max([p[2] FOR p IN positions]) AS north,
    list_min([p[1] FOR p IN positions]) AS west, list_max([p[1] FOR p IN positions]) AS east,
    (dense_rank() OVER (PARTITION BY inventory_id ORDER BY relative_orbit) - 1)::INT AS orbit_code,
    count(DISTINCT relative_orbit) OVER (PARTITION BY inventory_id) AS n_orbits
FROM typed
WHERE granule_name IS NOT NULL AND download_url IS NOT NULL AND relative_orbit IS NOT NULL AND scene_time IS NOT NULL
    AND len(positions) > 0
