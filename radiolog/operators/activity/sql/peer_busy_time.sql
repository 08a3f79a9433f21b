-- uses: daily_spans
WITH marked AS (
    SELECT *, start_us > max(end_us) OVER earlier AS opens
    FROM daily_spans
    WHERE peer_id > 0
    WINDOW earlier AS (
        PARTITION BY peer_id, span_date ORDER BY start_us, call_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
counted AS (
    SELECT
        *,
        count(*) FILTER (opens) OVER (PARTITION BY peer_id, span_date ORDER BY start_us, call_id)
            AS stretch
    FROM marked
),
stretches AS (
    SELECT peer_id, span_date, max(end_us) - min(start_us) AS micros
    FROM counted
    GROUP BY peer_id, span_date, stretch
)
SELECT
    peer_id,
    span_date AS busy_date,
    sum(micros) / 1e6 AS busy_seconds,
    count(*) AS n_stretches,
    max(micros) / 1e6 AS longest_seconds
FROM stretches
GROUP BY ALL
