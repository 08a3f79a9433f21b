-- uses: split_polls
SELECT
    cbridge, fetched_at, section,
    CAST(generate_subscripts(texts, 1) - 1 AS INTEGER) AS pos,
    update_number,
    string_split(unnest(texts), chr(11)) AS fields
FROM (
    SELECT *, 'active' AS section, active AS texts FROM split_polls
    UNION ALL
    SELECT *, 'done', done FROM split_polls
)
