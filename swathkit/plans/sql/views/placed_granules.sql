-- Each granule's latest version with the bounds of its footprint, which are null if that is invalid.
SELECT granule_name, make_timestamp(epoch_us(s.processing_date)) AS processing_date, relative_orbit,
    min(south) AS south, max(north) AS north, min(west) AS west, max(east) AS east
FROM latest_scenes s LEFT JOIN footprint_rings USING (footprint)
GROUP BY ALL
