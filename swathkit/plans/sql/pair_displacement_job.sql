WITH reliable AS (
    SELECT pair_id, p.file_name, row_no, col_no, p.v,
        count(*) OVER pair * row_no - sum(row_no) OVER pair AS r,
        count(*) OVER pair * col_no - sum(col_no) OVER pair AS c,
        p.v - avg(p.v) OVER pair AS d
    FROM product_pixels p JOIN product_pixels q USING (pair_id, row_no, col_no)
    WHERE p.ramp = 'phase' AND p.is_main AND p.v IS NOT NULL AND q.ramp = 'coherence' AND q.is_main AND q.v >= 0.25
    WINDOW pair AS (PARTITION BY pair_id)
), moments AS (
    -- Rows and columns are centred and scaled to whole numbers, so the determinant is exact.
    SELECT pair_id, sum(r * r) AS rr, sum(r * c) AS rc, sum(c * c) AS cc, sum(r * d) AS rd, sum(c * d) AS cd,
        rr * cc - rc * rc AS determinant
    FROM reliable GROUP BY pair_id
)
SELECT pair_id, row_no, col_no, west + (col_no + 0.5) * step_deg AS lon, north - 0.5 * step_deg AS lat,
    least(reference_date, secondary_date) AS start_date, greatest(reference_date, secondary_date) AS end_date,
    (d - (r * (rd * cc - cd * rc) + c * (cd * rr - rd * rc)) / determinant) / 6.28e0 * 27.733e0
        * sign(secondary_date - reference_date) AS change_mm
FROM reliable
JOIN moments USING (pair_id)
JOIN valid_requests USING (pair_id)
JOIN distinct_lines USING (pair_id, file_name, row_no)
WHERE determinant <> 0 AND reference_date <> secondary_date
