-- uses: described_calls
WITH windows AS (
    SELECT DISTINCT
        request_id, route, talkgroup,
        epoch_us(requested_at) AS until_us,
        until_us - CAST(coalesce(since_minutes, 2880) AS BIGINT) * 60000000 AS after_us
    FROM lookup_requests
    WHERE route IN ('calls_since', 'calls_by_talkgroup')
),
matches AS (
    SELECT request_id, call_time
    FROM windows AS w
    JOIN described_calls AS c ON epoch_us(call_time) > after_us AND epoch_us(call_time) <= until_us
    WHERE route = 'calls_since' OR lower(c.talkgroup) = lower(w.talkgroup)
)
SELECT request_id, count(call_time) AS n_calls, max(call_time) AS last_heard
FROM windows
LEFT JOIN matches USING (request_id)
GROUP BY request_id
