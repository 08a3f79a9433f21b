-- Every call with its talkgroup, UTC date, airtime and end.
-- uses: talkgroup_rules
SELECT
    calls.*,
    list_reduce(
        aliases,
        lambda label, pair: [replace(label[1], pair[1], pair[2])],
        [regexp_replace(dest_group, routing_suffix, '')]
    )[1] AS talkgroup,
    CAST(make_timestamp(epoch_us(call_time)) AS DATE) AS call_date,
    CASE
        WHEN duration BETWEEN 0 AND 86400
            THEN CAST(floor(CAST(duration AS DOUBLE) * 1000 + 0.5) AS BIGINT)
        ELSE 0
    END AS air_ms,
    make_timestamptz(epoch_us(call_time) + air_ms * 1000) AS call_end
FROM calls, talkgroup_rules
