SELECT roi_id, granule_name, relative_orbit, scene_time, download_url FROM roi_matches
