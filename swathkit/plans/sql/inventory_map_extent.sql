SELECT inventory_id, min(south) - 1 AS south, max(north) + 1 AS north, min(west) - 1 AS west, max(east) + 1 AS east,
    count(DISTINCT relative_orbit)::INT AS n_orbits,
    coalesce(list_sort(list(DISTINCT platform) FILTER (platform IS NOT NULL)), []) AS platforms
FROM inventory_features GROUP BY inventory_id
