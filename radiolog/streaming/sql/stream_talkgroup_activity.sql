-- uses: described_calls
SELECT window_end, talkgroup, count(*) AS n_calls, max(call_time) AS last_heard
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 6 HOUR, call_time, 'UTC') + to_hours(6 * unnest(range(1, 9)))
            AS window_end
    FROM described_calls
)
GROUP BY ALL
