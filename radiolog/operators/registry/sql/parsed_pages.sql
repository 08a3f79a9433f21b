-- Each page with its list of users, which is null if the page cannot be read.
SELECT
    page_id, snapshot_ts,
    CASE
        WHEN json_type(document, '$.users') = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(document, '$.users[*]'))
            THEN json_extract(document, '$.users[*]')
    END AS users
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM registry_pages)
