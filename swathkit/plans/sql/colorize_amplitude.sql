SELECT * EXCLUDE (ramp) FROM colored_pixels WHERE ramp = 'amplitude'
