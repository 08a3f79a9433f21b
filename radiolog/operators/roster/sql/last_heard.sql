SELECT radio_id, max(call_time) AS last_heard
FROM calls
WHERE radio_id > 0
GROUP BY radio_id
