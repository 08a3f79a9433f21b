-- The current version of each radio id once the landed snapshots are loaded.
-- uses: registry_load
SELECT *
FROM registry_load
QUALIFY row_number() OVER (PARTITION BY radio_id ORDER BY updated_ts DESC, version_id DESC) = 1
