SELECT * EXCLUDE (version_id), count(*) OVER (PARTITION BY radio_id) AS n_versions
FROM registry_history
QUALIFY row_number() OVER (PARTITION BY radio_id ORDER BY updated_ts DESC, version_id DESC) = 1
