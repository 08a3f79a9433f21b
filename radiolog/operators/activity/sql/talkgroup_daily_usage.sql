-- uses: described_calls
WITH calendar AS (
    SELECT
        talkgroup,
        CAST(unnest(generate_series(min(call_date), max(call_date), INTERVAL 1 DAY)) AS DATE)
            AS call_date
    FROM described_calls
    GROUP BY talkgroup
)
SELECT
    talkgroup, call_date,
    count(call_id) AS n_calls,
    count(DISTINCT radio_id) FILTER (radio_id > 0) AS n_radios,
    CAST(coalesce(sum(air_ms), 0) AS BIGINT) AS air_ms,
    CAST(sum(count(call_id)) OVER week AS BIGINT) AS n_calls_7d
FROM calendar
LEFT JOIN described_calls USING (talkgroup, call_date)
GROUP BY talkgroup, call_date
WINDOW week AS (PARTITION BY talkgroup ORDER BY call_date ROWS 6 PRECEDING)
