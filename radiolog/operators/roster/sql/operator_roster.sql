-- uses: current_users
SELECT
    upper(trim(callsign, ' ')) AS callsign,
    list_sort(list(DISTINCT radio_id)) AS radio_ids,
    count(DISTINCT calls.radio_id) AS n_heard_ids,
    count(call_id) AS n_calls,
    max(call_time) AS last_heard,
    first(radio_id ORDER BY call_time DESC NULLS LAST, radio_id) AS last_radio_id
FROM current_users
LEFT JOIN calls USING (radio_id)
WHERE radio_id > 0 AND trim(callsign, ' ') <> ''
GROUP BY 1
HAVING n_calls > 0
