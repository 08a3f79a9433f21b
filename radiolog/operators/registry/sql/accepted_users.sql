-- The users of accepted snapshots, each marked if it is the last entry for its id there.
-- uses: registry_scan, accepted_snapshots
SELECT
    *,
    row_number() OVER (PARTITION BY snapshot_ts, radio_id ORDER BY page_id DESC, pos DESC) = 1
        AS is_last
FROM registry_scan
SEMI JOIN accepted_snapshots USING (snapshot_ts)
