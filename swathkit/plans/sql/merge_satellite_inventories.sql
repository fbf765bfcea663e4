SELECT search_id, row_no, satellite, granule_name, relative_orbit, orbit_code, n_browse FROM merged_searches
