SELECT cbridge, logged_at, update_number
FROM ingest_log
QUALIFY row_number() OVER (PARTITION BY cbridge ORDER BY logged_at DESC, log_id DESC) = 1
