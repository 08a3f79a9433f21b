-- uses: split_polls, judged_records
SELECT cbridge, fetched_at, section, pos, reason, array_to_string(fields, chr(11)) AS raw_text
FROM judged_records
WHERE reason IS NOT NULL
UNION ALL
SELECT
    cbridge, fetched_at, 'payload', 0,
    CASE
        WHEN payload IS NULL THEN 'no_response'
        WHEN NOT is_usable THEN 'no_separator'
        ELSE 'bad_cursor'
    END,
    payload
FROM split_polls
WHERE update_number IS NULL
