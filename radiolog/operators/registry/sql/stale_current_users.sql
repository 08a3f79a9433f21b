-- uses: loaded_users, accepted_users, accepted_snapshots
WITH latest AS (
    FROM accepted_users WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM accepted_snapshots)
),
stale AS (
    FROM loaded_users AS h
    ANTI JOIN latest AS u
        ON h.radio_id = u.radio_id
        AND list_transform(
            [h.callsign, h.name, h.surname, h.city, h.state, h.country, h.remarks],
            lambda detail: coalesce(detail, '')
        ) = list_transform(
            [u.callsign, u.name, u.surname, u.city, u.state, u.country, u.remarks],
            lambda detail: coalesce(detail, '')
        )
)
SELECT
    stale.radio_id,
    CASE WHEN latest.radio_id IS NULL THEN 'removed' ELSE 'reverted' END AS reason,
    stale.callsign,
    stale.updated_ts,
    latest.callsign AS listed_callsign
FROM stale
LEFT JOIN latest ON latest.radio_id = stale.radio_id AND is_last
WHERE EXISTS (FROM accepted_snapshots)
