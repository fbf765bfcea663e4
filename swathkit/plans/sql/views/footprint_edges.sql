-- The edges of each distinct valid footprint. Catalog footprints have no holes, so a ring is a polygon.
WITH rings AS (
    SELECT footprint, unnest(texts) AS ring, generate_subscripts(texts, 1) AS ring_no
    FROM (SELECT DISTINCT footprint, regexp_extract_all(footprint, '\(([^()]+)\)', 1) AS texts FROM typed_scenes
        WHERE has_footprint)
), numbers AS (
    SELECT footprint, ring_no, regexp_extract_all(ring, '[^ ,]+')::DOUBLE[] AS n FROM rings
)
SELECT footprint, ring_no, i, n[2] AS y0, n[i] AS x1, n[i + 1] AS y1, n[i + 2] AS x2, n[i + 3] AS y2
FROM (SELECT *, unnest(range(1, len(n) - 1, 2)) AS i FROM numbers)
