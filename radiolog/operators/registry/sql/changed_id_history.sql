-- uses: multi_version_ids
SELECT registry_history.*
FROM registry_history
JOIN multi_version_ids USING (radio_id)
WHERE last_updated >= TIMESTAMPTZ '2023-12-24 00:00:00+00'
