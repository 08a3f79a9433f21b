-- uses: calls_decode
SELECT
    cbridge, call_time, source_peer, source_radio, dest_group,
    min(fetched_at) FILTER (section = 'active') AS first_active_at,
    max(fetched_at) FILTER (section = 'active') AS last_active_at,
    min(fetched_at) FILTER (section = 'done') AS done_at
FROM calls_decode
GROUP BY ALL
HAVING first_active_at IS NOT NULL
