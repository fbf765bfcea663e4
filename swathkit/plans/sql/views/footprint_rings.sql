SELECT footprint, ring_no, count(*) + 1 AS n_positions,
    min(y1) AS south, max(y1) AS north, min(x1) AS west, max(x1) AS east,
    abs(sum((x2 - x1) * (y1 + y2 - 2 * y0) ORDER BY i)) / 2 AS area
FROM footprint_edges GROUP BY ALL
