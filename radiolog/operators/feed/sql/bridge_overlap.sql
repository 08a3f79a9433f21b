-- uses: first_reports
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY cbridge) AS n_calls FROM first_reports)
SELECT
    a.cbridge AS bridge_a,
    b.cbridge AS bridge_b,
    count(*) AS n_shared,
    a.n_calls AS n_calls_a,
    b.n_calls AS n_calls_b,
    count(*) FILTER (a.fetched_at < b.fetched_at) AS n_a_first,
    count(*) FILTER (b.fetched_at < a.fetched_at) AS n_b_first
FROM counted AS a
JOIN counted AS b USING (call_time, source_peer, source_radio, dest_group)
WHERE a.cbridge < b.cbridge
GROUP BY ALL
