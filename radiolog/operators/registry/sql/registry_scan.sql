-- uses: parsed_pages
SELECT
    page_id, pos, snapshot_ts,
    CASE
        WHEN regexp_full_match(entry ->> 'radio_id', '[+-]?[0-9]+')
            THEN CAST(TRY_CAST(entry ->> 'radio_id' AS INTEGER) AS BIGINT)
    END AS radio_id,
    entry ->> 'callsign' AS callsign,
    nullif(entry ->> 'name', '') AS name,
    nullif(entry ->> 'surname', '') AS surname,
    nullif(entry ->> 'city', '') AS city,
    nullif(entry ->> 'state', '') AS state,
    nullif(entry ->> 'country', '') AS country,
    nullif(entry ->> 'remarks', '') AS remarks
FROM (
    SELECT *, CAST(generate_subscripts(users, 1) - 1 AS INTEGER) AS pos, unnest(users) AS entry
    FROM parsed_pages
)
