WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word, len(words) AS n_words FROM split
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    )) AS content
    FROM words
), repeats AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY content) > 1 AS starts_repeat FROM windows
), judged AS (
    SELECT *, bool_or(starts_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) AS is_removed
    FROM repeats
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
