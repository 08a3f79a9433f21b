-- uses: described_calls
WITH measured AS (
    SELECT
        peer_id, call_date,
        count(*) AS n_readings,
        list(rssi ORDER BY rssi)[(count(*) + 1) // 2] AS rssi_level
    FROM described_calls
    WHERE peer_id > 0 AND isfinite(rssi)
    GROUP BY peer_id, call_date
    HAVING n_readings >= 5
)
SELECT
    today.*,
    list(past.rssi_level ORDER BY past.rssi_level)[(count(*) + 1) // 2] AS rssi_baseline,
    count(*) AS n_baseline_days
FROM measured AS today
JOIN measured AS past
    ON past.peer_id = today.peer_id AND today.call_date - past.call_date BETWEEN 1 AND 28
GROUP BY today.peer_id, today.call_date, today.n_readings, today.rssi_level
HAVING n_baseline_days >= 5 AND round(rssi_baseline - today.rssi_level, 3) >= 6
