-- uses: current_users
SELECT DISTINCT request_id, u.radio_id, u.callsign, name, city, state, country
FROM lookup_requests AS r
JOIN current_users AS u ON u.callsign = upper(r.callsign)
WHERE route = 'user_by_callsign' AND r.callsign <> ''
