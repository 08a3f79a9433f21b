-- The first deliveries of the calls that are not stored, with the ids that they get.
-- uses: first_deliveries
SELECT
    (SELECT coalesce(max(call_id), 0) FROM calls)
        + row_number() OVER (ORDER BY fetched_at, cbridge, pos) AS call_id,
    *
FROM first_deliveries
ANTI JOIN calls USING (call_time, source_peer, source_radio, dest_group)
