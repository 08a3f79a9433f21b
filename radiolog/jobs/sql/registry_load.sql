-- uses: accepted_users
WITH unseen AS (
    SELECT *
    FROM accepted_users AS u
    ANTI JOIN registry_history AS h
        ON h.radio_id = u.radio_id
        AND list_transform(
            [h.callsign, h.name, h.surname, h.city, h.state, h.country, h.remarks],
            lambda detail: coalesce(detail, '')
        ) = list_transform(
            [u.callsign, u.name, u.surname, u.city, u.state, u.country, u.remarks],
            lambda detail: coalesce(detail, '')
        )
    QUALIFY row_number() OVER (
        PARTITION BY radio_id, callsign, name, surname, city, state, country, remarks
        ORDER BY snapshot_ts, page_id, pos
    ) = 1
)
SELECT * FROM registry_history
UNION ALL
SELECT
    (SELECT coalesce(max(version_id), 0) FROM registry_history)
        + row_number() OVER (ORDER BY snapshot_ts, page_id, pos),
    radio_id, callsign, name, surname, city, state, country, remarks, snapshot_ts
FROM unseen
