-- uses: roster_by_recency
SELECT
    row_number() OVER (ORDER BY last_heard DESC, radio_id) AS element_no,
    * REPLACE (strftime(timezone('UTC', last_heard), '%Y-%m-%dT%H:%M:%S.%gZ') AS last_heard)
FROM roster_by_recency
