WITH links AS (
    SELECT batch_id, list_min(days) AS earlier, list_max(days) AS later, pair_id,
        sign(secondary_date - reference_date) AS way
    FROM valid_requests
    WHERE earlier < later AND pair_id IN (SELECT pair_id FROM distinct_lines WHERE ramp = 'phase')
    QUALIFY pair_id = min(pair_id) OVER (PARTITION BY batch_id, earlier, later)
), triangles AS (
    SELECT ab.batch_id, ab.earlier AS date_a, ab.later AS date_b, bc.later AS date_c,
        ab.pair_id AS ab, bc.pair_id AS bc, ac.pair_id AS ac
    FROM links ab
    JOIN links bc ON bc.batch_id = ab.batch_id AND bc.earlier = ab.later
    JOIN links ac ON ac.batch_id = ab.batch_id AND ac.earlier = ab.earlier AND ac.later = bc.later
), phases AS (
    SELECT pair_id, row_no, col_no, v * way AS v FROM product_pixels JOIN links USING (pair_id) WHERE ramp = 'phase'
        AND is_main
), closures AS (
    SELECT t.*, abs(p.v + q.v - r.v) AS closure
    FROM triangles t
    LEFT JOIN phases p ON p.pair_id = t.ab
    LEFT JOIN phases q ON q.pair_id = t.bc AND q.row_no = p.row_no AND q.col_no = p.col_no
    LEFT JOIN phases r ON r.pair_id = t.ac AND r.row_no = p.row_no AND r.col_no = p.col_no
)
SELECT batch_id, date_a, date_b, date_c, count(closure) AS n_pixels, avg(closure) AS mean_abs_closure,
    count(*) FILTER (closure > 3.14e0) AS n_slips
FROM closures GROUP BY ALL
