-- uses: split_polls, calls_decode, latest_cursor
WITH taken AS (
    SELECT split_polls.*
    FROM split_polls
    LEFT JOIN latest_cursor USING (cbridge)
    WHERE logged_at IS NULL OR fetched_at > logged_at
),
added AS (
    FROM calls_decode
    SEMI JOIN taken USING (cbridge, fetched_at)
    ANTI JOIN calls USING (call_time, source_peer, source_radio, dest_group)
    WHERE section = 'done'
    QUALIFY row_number() OVER (
        PARTITION BY call_time, source_peer, source_radio, dest_group ORDER BY fetched_at, cbridge, pos
    ) = 1
),
progress AS (
    SELECT
        cbridge,
        count(*) AS n_polls,
        arg_max(update_number, fetched_at) FILTER (len(done) > 0) AS last_number
    FROM taken
    GROUP BY cbridge
)
SELECT
    cbridge,
    logged_at AS resumed_after,
    update_number AS cursor_before,
    coalesce(n_polls, 0) AS n_polls,
    coalesce(n_added, 0) AS n_added,
    coalesce(last_number, update_number) AS cursor_after
FROM progress
LEFT JOIN (SELECT cbridge, count(*) AS n_added FROM added GROUP BY cbridge) USING (cbridge)
FULL JOIN latest_cursor USING (cbridge)
