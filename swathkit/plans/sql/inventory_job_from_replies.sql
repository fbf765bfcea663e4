SELECT search_id, relative_orbit, min(scene_time)::DATE AS start_date, max(scene_time)::DATE AS stop_date,
    count(DISTINCT scene_time::DATE) AS n_dates, count(*) AS n_frames,
    any_value(flight_direction ORDER BY row_no) AS direction, first(time_text[12:] ORDER BY row_no) AS utc,
    sum(count(*)) OVER (PARTITION BY search_id) * 5 / 1000 AS archive_tb
FROM merged_searches GROUP BY search_id, relative_orbit
