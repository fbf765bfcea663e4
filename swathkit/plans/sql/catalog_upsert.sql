WITH winners AS (
    SELECT * FROM reply_records WHERE is_valid AND processing_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY granule_name ORDER BY processing_date DESC, fetched_at DESC, reply_id DESC, record_no DESC) = 1
), kept AS (
    SELECT *, make_timestamp(epoch_us(processing_date)) AS published FROM latest_scenes
)
SELECT granule_name,
    CASE WHEN k.published IS NULL THEN 'inserted' WHEN w.processing_date > k.published THEN 'updated'
        ELSE 'kept' END AS action,
    if(action = 'kept', k.published, w.processing_date) AS processing_date,
    if(action = 'kept', k.download_url, w.download_url) AS download_url,
    if(action = 'kept', k.platform, w.platform) AS platform
FROM kept k FULL JOIN winners w USING (granule_name)
