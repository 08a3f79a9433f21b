-- uses: current_users
SELECT
    call_id, call_time, c.radio_id, version_id, h.callsign, h.name, h.city,
    u.callsign AS current_callsign
FROM calls AS c
LEFT JOIN registry_history AS h ON h.radio_id = c.radio_id AND h.updated_ts <= call_time
LEFT JOIN current_users AS u ON u.radio_id = c.radio_id
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY h.updated_ts DESC, version_id DESC) = 1
