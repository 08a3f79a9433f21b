-- uses: feed_records
SELECT
    cbridge, fetched_at, section, pos,
    CAST(TRY_CAST(coalesce(regexp_extract_all(fields[3], '[0-9]{4,}')[1], '-1') AS INTEGER) AS BIGINT)
        AS peer_id,
    CAST(TRY_CAST(coalesce(regexp_extract_all(fields[4], '[0-9]{4,}')[1], '-1') AS INTEGER) AS BIGINT)
        AS radio_id
FROM feed_records
