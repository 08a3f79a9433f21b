-- uses: first_reports
WITH lags AS (
    SELECT
        cbridge,
        CASE
            WHEN duration BETWEEN 0 AND 86400
                THEN CAST(floor(CAST(duration AS DOUBLE) * 1000 + 0.5) AS BIGINT)
            ELSE 0
        END AS air_ms,
        (epoch_us(fetched_at) - epoch_us(call_time) - air_ms * 1000) / 1e6 AS seconds
    FROM first_reports
)
SELECT
    cbridge,
    count(*) AS n_calls,
    count(*) FILTER (seconds < 0) AS n_ahead,
    count(*) FILTER (seconds > 3600) AS n_late,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_lag,
    list(seconds ORDER BY seconds)[(99 * count(*) + 99) // 100] AS p99_lag,
    max(seconds) AS max_lag
FROM lags
GROUP BY cbridge
