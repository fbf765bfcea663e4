SELECT r.roi_id, s.*
FROM valid_rois r JOIN box_records s USING (south, north, west, east)
WHERE s.beam_mode = coalesce(nullif(r.beam_mode, ''), 'IW')
    AND s.relative_orbit = coalesce(r.relative_orbit, s.relative_orbit)
    AND (coalesce(r.flight_direction, '') = '' OR s.flight_direction = r.flight_direction)
    AND coalesce(epoch_us(s.scene_time) >= epoch_us(r.start_time), true)
    AND coalesce(epoch_us(s.scene_time) <= epoch_us(r.stop_time), true)
