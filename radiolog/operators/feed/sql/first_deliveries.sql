-- uses: calls_decode
SELECT
    *,
    count(*) OVER same_call AS n_deliveries,
    count(DISTINCT cbridge) OVER same_call AS n_bridges
FROM calls_decode
WHERE section = 'done'
WINDOW same_call AS (PARTITION BY call_time, source_peer, source_radio, dest_group)
QUALIFY row_number() OVER (same_call ORDER BY fetched_at, cbridge, pos) = 1
