-- uses: current_users
SELECT radio_id, n_versions, updated_ts AS last_updated
FROM current_users
WHERE n_versions > 1
