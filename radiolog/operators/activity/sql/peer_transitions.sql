WITH moves AS (
    SELECT
        *,
        lag(peer_id) OVER (PARTITION BY radio_id ORDER BY call_time, call_id) AS from_peer_id
    FROM calls
    WHERE radio_id > 0 AND peer_id > 0
    QUALIFY from_peer_id <> peer_id
)
SELECT
    from_peer_id,
    peer_id AS to_peer_id,
    count(*) AS n_moves,
    count(DISTINCT radio_id) AS n_radios,
    max(call_time) AS last_move
FROM moves
GROUP BY ALL
