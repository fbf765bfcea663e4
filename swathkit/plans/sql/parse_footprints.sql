SELECT granule_name, make_timestamp(epoch_us(s.processing_date)) AS processing_date, count(*)::INT AS n_polygons,
    sum(n_positions)::INT AS n_positions, min(south) AS south, max(north) AS north, min(west) AS west,
        max(east) AS east,
    sum(area) AS area
FROM (SELECT DISTINCT * FROM scenes) s JOIN footprint_rings USING (footprint)
GROUP BY granule_name, s.processing_date
