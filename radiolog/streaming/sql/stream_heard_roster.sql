-- uses: current_users
SELECT
    radio_id,
    max(call_time) AS last_heard,
    count(*) AS n_calls,
    callsign, name, surname, city, state, country, remarks
FROM calls
LEFT JOIN current_users USING (radio_id)
WHERE radio_id > 0
GROUP BY ALL
