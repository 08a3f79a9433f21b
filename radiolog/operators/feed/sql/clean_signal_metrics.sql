-- uses: feed_records
WITH patterns AS (
    SELECT
        '(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?' AS digits,
        ' *[+-]?' || digits || ' *' AS whole,
        '^[\s\v\p{Z}\x{FEFF}]*([+-]?(?:' || digits || '|Infinity))' AS beginning
)
SELECT
    cbridge, fetched_at, section, pos,
    CASE
        WHEN regexp_full_match(fields[2], whole) AND isfinite(TRY_CAST(fields[2] AS FLOAT))
            THEN TRY_CAST(fields[2] AS FLOAT)
    END AS duration,
    TRY_CAST(regexp_extract(fields[6], beginning, 1) AS DOUBLE) AS rssi,
    TRY_CAST(regexp_extract(regexp_replace(fields[8], '%', ''), beginning, 1) AS DOUBLE) AS loss_rate
FROM feed_records, patterns
