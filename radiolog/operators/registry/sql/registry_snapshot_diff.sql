-- uses: accepted_users, accepted_snapshots
WITH listings AS (
    SELECT
        snapshot_ts AS listed_at,
        radio_id,
        [callsign, name, surname, city, state, country, remarks] AS details
    FROM accepted_users
    WHERE is_last
),
earlier AS (FROM accepted_snapshots JOIN listings ON listed_at = previous_ts),
later AS (FROM accepted_snapshots JOIN listings ON listed_at = snapshot_ts)
SELECT
    snapshot_ts, radio_id, previous_ts,
    CASE
        WHEN earlier.details IS NULL THEN 'added'
        WHEN later.details IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    earlier.details[1] AS old_callsign,
    later.details[1] AS new_callsign
FROM earlier
FULL JOIN later USING (snapshot_ts, previous_ts, radio_id)
WHERE previous_ts IS NOT NULL AND earlier.details IS DISTINCT FROM later.details
