SELECT * FROM roi_records WHERE is_latest
