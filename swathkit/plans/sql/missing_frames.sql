WITH frames AS (
    SELECT relative_orbit, flight_direction, acq_date, frame_number
    FROM dated_granules WHERE processing_level = 'SLC' AND flight_direction IN ('ASCENDING', 'DESCENDING')
), absent AS (
    SELECT relative_orbit, flight_direction, acq_date, unnest(range(min(frame_number), max(frame_number))) AS frame
    FROM frames GROUP BY relative_orbit, flight_direction, acq_date
    EXCEPT SELECT * FROM frames
), runs AS (
    SELECT *, frame - row_number() OVER (PARTITION BY relative_orbit, flight_direction, acq_date ORDER BY frame) AS run
    FROM absent
)
SELECT relative_orbit, flight_direction, acq_date, min(frame)::INT AS first_missing, max(frame)::INT AS last_missing,
    count(*)::INT AS n_missing
FROM runs GROUP BY relative_orbit, flight_direction, acq_date, run
