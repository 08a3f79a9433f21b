SELECT
    cbridge, radio_id,
    count(*) AS est_calls,
    CAST(sum(count(*)) OVER (PARTITION BY cbridge) AS BIGINT) AS bridge_calls
FROM calls
WHERE radio_id > 0 AND cbridge IS NOT NULL
GROUP BY cbridge, radio_id
QUALIFY 100 * est_calls >= bridge_calls
