-- uses: described_calls
WITH replies AS (
    SELECT radio_id AS from_radio_id, lag(radio_id) OVER turns AS to_radio_id, call_time
    FROM described_calls
    WHERE radio_id > 0
    WINDOW turns AS (PARTITION BY talkgroup ORDER BY call_time, call_id)
    QUALIFY to_radio_id <> radio_id AND call_time <= lag(call_end) OVER turns + INTERVAL 30 SECOND
)
SELECT from_radio_id, to_radio_id, count(*) AS n_replies, max(call_time) AS last_reply
FROM replies
GROUP BY ALL
