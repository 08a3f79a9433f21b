-- uses: described_calls, current_users
WITH talkers AS (
    SELECT talkgroup, radio_id, count(*) AS n_calls, CAST(sum(air_ms) AS BIGINT) AS air_ms
    FROM described_calls
    WHERE radio_id > 0
    GROUP BY ALL
)
SELECT
    talkgroup,
    CAST(row_number() OVER (PARTITION BY talkgroup ORDER BY air_ms DESC, radio_id) AS INTEGER)
        AS place,
    radio_id, callsign, n_calls, air_ms,
    air_ms / nullif(sum(air_ms) OVER (PARTITION BY talkgroup), 0) AS air_share
FROM talkers
LEFT JOIN current_users USING (radio_id)
QUALIFY place <= 10
