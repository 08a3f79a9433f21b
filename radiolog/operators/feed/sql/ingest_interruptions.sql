SELECT
    log_id, cbridge, logged_at, update_number,
    lag(logged_at) OVER polls AS previous_at,
    lag(update_number) OVER polls AS previous_number,
    logged_at > previous_at + INTERVAL 6 HOUR AS is_gap,
    update_number < previous_number AS is_reset
FROM ingest_log
WINDOW polls AS (PARTITION BY cbridge ORDER BY logged_at, log_id)
QUALIFY is_gap OR is_reset
