-- uses: registry_validate
SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts
FROM (SELECT snapshot_ts FROM registry_pages EXCEPT SELECT snapshot_ts FROM registry_validate)
