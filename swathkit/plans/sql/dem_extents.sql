WITH extents AS (
    SELECT roi_id,
        least(greatest(floor(south) - 1, -90), 90)::INT AS s, least(greatest(ceil(north) + 1, -90), 90)::INT AS n,
        least(greatest(floor(west) - 1, -180), 180)::INT AS w, least(greatest(ceil(east) + 1, -180), 180)::INT AS e
    FROM valid_rois
)
SELECT s AS south, n AS north, w AS west, e AS east,
    printf('demLat_%s%02d_%s%02d_Lon_%s%03d_%s%03d.dem.wgs84', if(s < 0, 'S', 'N'), abs(s), if(n < 0, 'S', 'N'), abs(n),
           if(w < 0, 'W', 'E'), abs(w), if(e < 0, 'W', 'E'), abs(e)) AS dem_name,
    (n - s) * (e - w) AS n_tiles, count(*) AS n_rois, min(roi_id) AS first_roi_id
FROM extents GROUP BY s, n, w, e
