-- Each bridge's first record of each finished call.
-- uses: calls_decode
SELECT *
FROM calls_decode
WHERE section = 'done'
QUALIFY row_number() OVER (
    PARTITION BY cbridge, call_time, source_peer, source_radio, dest_group ORDER BY fetched_at, pos
) = 1
