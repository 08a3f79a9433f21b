-- uses: described_calls, current_users
WITH placed AS (
    SELECT
        radio_id, updated_ts, call_id, air_ms,
        upper(trim(coalesce(country, ''), ' ')) AS in_country,
        upper(trim(coalesce(state, ''), ' ')) AS in_state
    FROM current_users
    FULL JOIN described_calls USING (radio_id)
    WHERE radio_id > 0
)
SELECT
    CASE grouping(in_country, in_state) WHEN 0 THEN 'state' WHEN 1 THEN 'country' ELSE 'total' END
        AS region_level,
    coalesce(in_country, '') AS country,
    coalesce(in_state, '') AS state,
    count(DISTINCT radio_id) FILTER (updated_ts IS NOT NULL) AS n_registered,
    count(DISTINCT radio_id) FILTER (call_id IS NOT NULL) AS n_heard,
    count(call_id) AS n_calls,
    CAST(coalesce(sum(air_ms), 0) AS BIGINT) AS air_ms
FROM placed
GROUP BY ROLLUP (in_country, in_state)
