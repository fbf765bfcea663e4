SELECT * FROM rois WHERE isfinite(south + north + west + east) AND south <= north AND west <= east
