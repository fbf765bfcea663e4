WITH sides AS (
    SELECT p.*, 'https://orbits.radar.example/aux_poeorb/' || orbit_file AS orbit_url
    FROM inventory_passes p
    LEFT JOIN listed_days ON satellite = first_name[:3]
        AND valid_day = strftime(try_strptime(first_name[18:25], '%Y%m%d')::DATE - 1, '%Y%m%d')
), lists AS (
    SELECT pair_id, a.orbit_url IS NOT NULL AND b.orbit_url IS NOT NULL AS use_precise,
        coalesce(a.urls, []) || coalesce(b.urls, [])
            || CASE WHEN use_precise THEN [a.orbit_url, b.orbit_url] WHEN a.orbit_url IS NOT NULL THEN [a.orbit_url]
                ELSE [] END
            AS links
    FROM valid_requests r
    SEMI JOIN readable_inventories USING (inventory_id)
    LEFT JOIN sides a ON a.inventory_id = r.inventory_id AND a.relative_orbit = r.relative_orbit
        AND a.acq_date = reference_date
    LEFT JOIN sides b ON b.inventory_id = r.inventory_id AND b.relative_orbit = r.relative_orbit
        AND b.acq_date = secondary_date
)
SELECT pair_id, coalesce(array_to_string(links, chr(10)), '') AS download_links, len(links)::INT AS n_urls, use_precise
FROM lists
