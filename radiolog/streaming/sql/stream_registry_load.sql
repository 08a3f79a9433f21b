-- uses: registry_scan, accepted_snapshots, registry_load
WITH added AS (
    SELECT updated_ts, version_id = min(version_id) OVER (PARTITION BY radio_id) AS is_new_id
    FROM registry_load
    QUALIFY version_id NOT IN (SELECT version_id FROM registry_history)
)
SELECT
    snapshot_ts,
    snapshot_ts IN (SELECT snapshot_ts FROM accepted_snapshots) AS loaded,
    (SELECT count(*) FROM registry_scan AS u WHERE u.snapshot_ts = s.snapshot_ts) AS n_users,
    (SELECT count(*) FROM added WHERE updated_ts = snapshot_ts) AS n_new_versions,
    (SELECT count(*) FROM added WHERE updated_ts = snapshot_ts AND is_new_id) AS n_new_ids,
    (SELECT count(*) FROM registry_history)
        + (SELECT count(*) FROM added WHERE updated_ts <= snapshot_ts) AS n_history_rows
FROM (SELECT DISTINCT snapshot_ts FROM registry_pages) AS s
