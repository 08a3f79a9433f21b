-- uses: feed_ingest, loaded_users
SELECT radio_id, max(call_time) AS last_heard, callsign, name, surname, city, state, country, remarks
FROM feed_ingest
LEFT JOIN loaded_users USING (radio_id)
WHERE radio_id > 0
GROUP BY ALL
