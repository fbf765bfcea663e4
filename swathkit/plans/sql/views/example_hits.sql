-- What the example search finds.
SELECT granule_name, platform, relative_orbit, scene_time, download_url
FROM box_records
WHERE south = -0.6 AND north = 0.25 AND west = -178.4 AND east = -175.1
    AND is_latest AND beam_mode = 'IW' AND flight_direction = 'ASCENDING' AND year(scene_time) = 2019
