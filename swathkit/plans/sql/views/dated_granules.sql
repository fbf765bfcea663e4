SELECT * FROM latest_scenes WHERE scene_time IS NOT NULL AND relative_orbit IS NOT NULL
