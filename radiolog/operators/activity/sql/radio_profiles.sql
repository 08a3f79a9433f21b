-- uses: described_calls
WITH weighed AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY radio_id, peer_id) AS peer_calls,
        count(*) OVER (PARTITION BY radio_id, talkgroup) AS talkgroup_calls,
        call_date - CAST(dense_rank() OVER (PARTITION BY radio_id ORDER BY call_date) AS INTEGER)
            AS streak
    FROM described_calls
    WHERE radio_id > 0
)
SELECT
    radio_id,
    min(call_time) AS first_heard,
    max(call_time) AS last_heard,
    count(*) AS n_calls,
    CAST(sum(air_ms) AS BIGINT) AS air_ms,
    count(*) FILTER (air_ms < 1000) AS n_key_ups,
    count(DISTINCT call_date) AS n_days,
    max(streak_days) AS longest_streak,
    first(peer_id ORDER BY peer_calls DESC, peer_id) FILTER (peer_id > 0) AS home_peer_id,
    first(talkgroup ORDER BY talkgroup_calls DESC, talkgroup) AS top_talkgroup
FROM (
    SELECT *, count(DISTINCT call_date) OVER (PARTITION BY radio_id, streak) AS streak_days
    FROM weighed
)
GROUP BY radio_id
