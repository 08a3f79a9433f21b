-- uses: feed_records
WITH readings AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(
                fields[1], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,9} [A-Za-z]{3} \d{1,2}'
            ) THEN regexp_replace(fields[1], '(\.\d{1,3})\d*', '\1')
        END AS reading,
        year(timezone('America/Los_Angeles', fetched_at)) AS local_year,
        unnest([0, 1]) AS years_back
    FROM feed_records
),
attempts AS (
    SELECT
        *,
        try_strptime((local_year - years_back) || ' ' || reading, '%Y %H:%M:%S.%f %b %d') AS wall,
        timezone('America/Los_Angeles', wall) AS later,
        -- DuckDB takes the later instant of an hour that the clock goes through twice.
        CASE
            WHEN timezone('America/Los_Angeles', later - INTERVAL 1 HOUR) = wall
                THEN later - INTERVAL 1 HOUR
            ELSE later
        END AS moment
    FROM readings
)
SELECT
    cbridge, fetched_at, section, pos,
    CASE
        WHEN max(moment) FILTER (years_back = 0) > fetched_at + INTERVAL 24 HOUR
            THEN max(moment) FILTER (years_back = 1)
        ELSE max(moment) FILTER (years_back = 0)
    END AS call_time
FROM attempts
GROUP BY cbridge, fetched_at, section, pos
