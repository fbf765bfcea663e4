SELECT reply_id, record_no, granule_name, download_url, platform, flight_direction, relative_orbit, scene_time,
    strftime(scene_time, '%H:%M:%S') AS utc, is_valid
FROM reply_records
