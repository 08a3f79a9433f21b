-- uses: daily_spans
WITH levels AS (
    SELECT span_date, at_us, sum(step) OVER (PARTITION BY span_date ORDER BY at_us) AS on_air
    FROM (SELECT span_date, unnest([start_us, end_us]) AS at_us, unnest([1, -1]) AS step FROM daily_spans)
)
SELECT
    span_date AS load_date,
    CAST(max(on_air) AS BIGINT) AS peak_calls,
    make_timestamptz(first(at_us ORDER BY on_air DESC, at_us)) AS peak_at
FROM levels
GROUP BY span_date
