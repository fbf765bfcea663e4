-- The footprints that meet each searched box: an edge survives clipping to the box, or the box's corner is inside.
WITH boxes AS (
    SELECT south, north, west, east FROM valid_rois
    UNION SELECT south, north, west, east FROM inventory_files WHERE south <= north AND west <= east
    UNION SELECT -0.6::DOUBLE, 0.25::DOUBLE, -178.4::DOUBLE, -175.1::DOUBLE
), clipped AS (
    SELECT b.*, e.footprint, e.ring_no,
        (b.west - x1) / nullif(x2 - x1, 0) AS at_west, (b.east - x1) / nullif(x2 - x1, 0) AS at_east,
        (b.south - y1) / nullif(y2 - y1, 0) AS at_south, (b.north - y1) / nullif(y2 - y1, 0) AS at_north,
        (x1 <> x2 OR x1 BETWEEN b.west AND b.east) AND (y1 <> y2 OR y1 BETWEEN b.south AND b.north)
            AND greatest(0, least(at_west, at_east), least(at_south, at_north))
                <= least(1, greatest(at_west, at_east), greatest(at_south, at_north)) AS survives,
        (y1 > b.south) <> (y2 > b.south) AND x1 + at_south * (x2 - x1) > b.west AS crosses_ray
    FROM boxes b
    JOIN footprint_rings r ON r.west <= b.east AND b.west <= r.east AND r.south <= b.north AND b.south <= r.north
    JOIN footprint_edges e ON e.footprint = r.footprint AND e.ring_no = r.ring_no
)
SELECT DISTINCT south, north, west, east, footprint
FROM clipped GROUP BY south, north, west, east, footprint, ring_no
HAVING bool_or(survives) OR count(*) FILTER (crosses_ray) % 2 = 1
