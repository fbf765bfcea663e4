WITH stops AS (
    SELECT *, unnest(range(64))::INT AS stop_no
    FROM (VALUES ('amplitude', 1e0, 1e5), ('coherence', 1e-5, 1e0), ('phase', -5e1, 5e1)) limits(ramp, low, high)
), shaded AS (
    SELECT ramp, stop_no, low + stop_no * (high - low) / 63 AS v,
        least(greatest(floor(256 * CASE ramp
            WHEN 'coherence' THEN (v - 1e-5) / (1 - 1e-5)
            WHEN 'phase' THEN v / 6.28e0 - floor(v / 6.28e0)
            ELSE ln(abs(v)) / ln(1e5) END), 0), 255) AS shade
    FROM stops
)
SELECT ramp, stop_no, v AS stop_value, floor(255 * red)::INT AS red, floor(255 * green)::INT AS green,
    floor(255 * blue)::INT AS blue
FROM shaded JOIN color_ramps USING (ramp, shade)
UNION ALL
SELECT DISTINCT ramp, 64, NULL, 0, 0, 0 FROM stops
