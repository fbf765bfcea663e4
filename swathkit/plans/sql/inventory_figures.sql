SELECT inventory_id, relative_orbit, min(acq_date) AS start_date, max(acq_date) AS stop_date,
    count(DISTINCT acq_date) AS n_dates, count(*) AS n_frames,
    any_value(flight_direction ORDER BY feature_no) AS direction, first(time_text[12:] ORDER BY feature_no) AS utc,
    orbit_code, if(n_orbits = 1, 0, orbit_code / (n_orbits - 1)) AS palette_pos
FROM inventory_features GROUP BY inventory_id, relative_orbit, orbit_code, n_orbits
