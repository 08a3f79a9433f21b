WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)), lambda place: array_to_string(words[place:place + 4], ' ')
    )) AS shingles
    FROM split
    WHERE len(words) > 0
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM members AS a
    JOIN members AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING count(*) / (a.size + b.size - count(*)) >= 0.8
), reachable AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON links.doc_id = reachable.reached_id
)
SELECT
    doc_id,
    min(reached_id) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reachable.doc_id) AS n_links
FROM reachable
GROUP BY doc_id
