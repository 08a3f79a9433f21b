-- uses: calls_since
SELECT max(call_time) AS last_heard, count(*) AS n_calls, talkgroup
FROM calls_since
GROUP BY ALL
