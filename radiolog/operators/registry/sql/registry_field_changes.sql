WITH cells AS (
    SELECT
        version_id, radio_id, updated_ts,
        unnest(['callsign', 'name', 'surname', 'city', 'state', 'country', 'remarks']) AS field,
        unnest([callsign, name, surname, city, state, country, remarks]) AS new_value
    FROM registry_history
)
SELECT version_id, field, radio_id, updated_ts, lag(new_value) OVER versions AS old_value, new_value
FROM cells
WINDOW versions AS (PARTITION BY radio_id, field ORDER BY updated_ts, version_id)
QUALIFY row_number() OVER versions > 1 AND coalesce(old_value, '') <> coalesce(new_value, '')
