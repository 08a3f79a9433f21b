-- Every record with its typed fields and the reason, if any, why it is invalid.
-- uses: feed_records, resolve_call_times, extract_ids, clean_signal_metrics
SELECT
    *,
    CASE
        WHEN len(fields) < 8 THEN 'short_record'
        WHEN call_time IS NULL THEN 'bad_time'
        WHEN duration IS NULL THEN 'bad_duration'
        WHEN peer_id IS NULL OR radio_id IS NULL THEN 'bad_id'
    END AS reason
FROM feed_records
JOIN resolve_call_times USING (cbridge, fetched_at, section, pos)
JOIN extract_ids USING (cbridge, fetched_at, section, pos)
JOIN clean_signal_metrics USING (cbridge, fetched_at, section, pos)
