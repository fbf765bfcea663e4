SELECT if(flight_direction IN ('ASCENDING', 'DESCENDING') AND platform IN ('Sentinel-1A', 'Sentinel-1B'),
          if(flight_direction = 'ASCENDING', 'Asc S1', 'Dsc S1') || platform[-1], 'other') AS series,
    relative_orbit, count(*) AS n_frames, list_sort(list(DISTINCT acq_date)) AS acq_dates
FROM dated_records GROUP BY series, relative_orbit
