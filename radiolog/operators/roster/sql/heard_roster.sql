-- uses: last_heard, current_users
SELECT * EXCLUDE (updated_ts, n_versions)
FROM last_heard
LEFT JOIN current_users USING (radio_id)
