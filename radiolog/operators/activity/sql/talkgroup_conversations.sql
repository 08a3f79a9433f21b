-- uses: described_calls
WITH marked AS (
    SELECT *, call_time > max(call_end) OVER earlier + INTERVAL 60 SECOND AS opens
    FROM described_calls
    WINDOW earlier AS (
        PARTITION BY talkgroup ORDER BY call_time, call_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
counted AS (
    SELECT
        *,
        count(*) FILTER (opens) OVER (PARTITION BY talkgroup ORDER BY call_time, call_id)
            AS conversation
    FROM marked
)
SELECT
    first(call_id ORDER BY call_time, call_id) AS first_call_id,
    talkgroup,
    min(call_time) AS started_at,
    max(call_end) AS ended_at,
    count(*) AS n_calls,
    count(DISTINCT radio_id) FILTER (radio_id > 0) AS n_radios,
    CAST(sum(air_ms) AS BIGINT) AS air_ms
FROM counted
GROUP BY talkgroup, conversation
