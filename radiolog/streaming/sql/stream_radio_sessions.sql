-- uses: described_calls
WITH marked AS (
    SELECT
        *,
        call_time > lag(call_time) OVER (PARTITION BY radio_id ORDER BY call_time)
            + INTERVAL 30 MINUTE AS opens
    FROM described_calls
    WHERE radio_id > 0
),
counted AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY radio_id ORDER BY call_time) AS session_no
    FROM marked
)
SELECT
    radio_id,
    min(call_time) AS first_call,
    max(call_time) AS last_call,
    count(*) AS n_calls,
    CAST(sum(air_ms) AS BIGINT) AS air_ms
FROM counted
GROUP BY radio_id, session_no
