-- uses: split_polls, calls_decode, first_deliveries
SELECT
    cbridge,
    CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
    count(*) AS n_polls,
    count(*) FILTER (NOT is_usable) AS n_failed,
    count(*) FILTER (is_usable AND len(active) + len(done) = 0) AS n_idle,
    CAST(sum(len(done)) AS BIGINT) AS n_done,
    n_done - CAST(coalesce(sum(valid), 0) AS BIGINT) AS n_invalid,
    CAST(coalesce(sum(firsts), 0) AS BIGINT) AS n_first,
    n_done - n_invalid - n_first AS n_repeated
FROM split_polls
LEFT JOIN (
    SELECT cbridge, fetched_at, count(*) AS valid FROM calls_decode WHERE section = 'done' GROUP BY ALL
) USING (cbridge, fetched_at)
LEFT JOIN (
    SELECT cbridge, fetched_at, count(*) AS firsts FROM first_deliveries GROUP BY ALL
) USING (cbridge, fetched_at)
GROUP BY cbridge, fetch_date
