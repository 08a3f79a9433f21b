-- uses: accepted_users
SELECT
    radio_id, callsign, name, surname, city, state, country, remarks,
    min(snapshot_ts) AS first_seen,
    max(snapshot_ts) AS last_seen,
    count(DISTINCT snapshot_ts) AS n_snapshots
FROM accepted_users
GROUP BY ALL
