-- uses: current_users
SELECT
    radio_id,
    CASE WHEN callsign IS NULL THEN 'unregistered' ELSE 'no_callsign' END AS reason,
    count(*) AS n_calls,
    min(call_time) AS first_heard,
    max(call_time) AS last_heard,
    count(DISTINCT peer_id) FILTER (peer_id > 0) AS n_peers,
    last(source_radio ORDER BY call_time, call_id) AS source_radio,
    last(source_peer ORDER BY call_time, call_id) AS source_peer
FROM calls
LEFT JOIN current_users USING (radio_id)
WHERE radio_id > 0 AND coalesce(callsign, '') = ''
GROUP BY ALL
