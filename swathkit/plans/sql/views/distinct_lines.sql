SELECT *,
    CASE WHEN file_name IN ('coherence-cog.tif', 'phsig.cor.geo.vrt', 'topophase.cor.geo.vrt') THEN 'coherence'
        WHEN file_name IN ('unwrapped-phase-cog.tif', 'filt_topophase.unw.geo.vrt') THEN 'phase'
        ELSE 'amplitude' END AS ramp,
    file_name = min(file_name) OVER (PARTITION BY pair_id, ramp) AS is_main
FROM (SELECT DISTINCT ON (pair_id, file_name, row_no) * FROM product_lines)
