-- Each distinct poll with its cursor and the texts of its active and finished records.
SELECT
    cbridge, fetched_at, payload,
    coalesce(contains(payload, chr(8)), false) AS is_usable,
    CASE WHEN regexp_full_match(pieces[1], '[0-9]+') THEN TRY_CAST(pieces[1] AS INTEGER) END
        AS update_number,
    CASE
        WHEN is_usable AND NOT contains(sections[1], '&nbsp;' || chr(11) || ' ' || chr(11))
            THEN string_split(sections[1], chr(9))
        ELSE []
    END AS active,
    coalesce(pieces[2:], []) AS done
FROM (
    SELECT DISTINCT
        *, string_split(payload, chr(8)) AS sections, string_split(sections[2], chr(9)) AS pieces
    FROM feed_payloads
)
