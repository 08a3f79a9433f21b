SELECT
    radio_id,
    CAST(row_number() OVER newest_first AS INTEGER) AS call_no,
    call_time, duration, source_peer, dest_group
FROM calls
SEMI JOIN registry_history USING (radio_id)
SEMI JOIN (FROM lookup_requests WHERE route = 'calls_by_id') USING (radio_id)
WINDOW newest_first AS (
    PARTITION BY radio_id ORDER BY call_time DESC, source_peer, source_radio, dest_group
)
QUALIFY call_no <= 100
