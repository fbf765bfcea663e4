WITH last_replies AS (
    SELECT reply_id, search_id FROM search_replies WHERE satellite IN ('SA', 'SB')
    QUALIFY row_number() OVER (PARTITION BY search_id, satellite ORDER BY fetched_at DESC, reply_id DESC) = 1
), answered AS (
    SELECT reply_id FROM last_replies SEMI JOIN readable_replies USING (reply_id)
    QUALIFY count(*) OVER (PARTITION BY search_id) = 2
)
SELECT *, (row_number() OVER (PARTITION BY search_id ORDER BY satellite, record_no) - 1)::INT AS row_no,
    (dense_rank() OVER (PARTITION BY search_id ORDER BY relative_orbit) - 1)::INT AS orbit_code
FROM reply_records SEMI JOIN answered USING (reply_id) WHERE is_valid
