-- uses: heard_roster
WITH formatted AS (
    SELECT
        *,
        list_transform([name, city, state, country], lambda detail: array_to_string(
            list_transform(
                regexp_extract_all(detail, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
                lambda run: CASE
                    WHEN regexp_matches(run, '^[\p{L}\p{Nd}]') THEN upper(run[1]) || lower(run[2:])
                    ELSE run
                END
            ),
            ''
        )) AS titled
    FROM heard_roster
    WHERE callsign <> ''
)
SELECT
    row_number() OVER (ORDER BY last_heard DESC, radio_id) AS contact_no,
    radio_id, last_heard,
    upper(callsign) AS callsign,
    coalesce(titled[1], '') AS name,
    titled[2] AS city,
    titled[3] AS state,
    titled[4] AS country
FROM formatted
