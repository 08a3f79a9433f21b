-- uses: feed_ingest
SELECT
    radio_id,
    count(*) FILTER (NOT is_old) AS n_live,
    count(*) FILTER (is_old) AS n_archived,
    max(call_time) AS last_heard
FROM (SELECT *, call_time < TIMESTAMPTZ '2023-12-25 00:00:00+00' - INTERVAL 28 DAY AS is_old FROM feed_ingest)
GROUP BY radio_id
