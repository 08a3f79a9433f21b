-- uses: described_calls
SELECT
    call_date,
    count(*) AS n_calls,
    count(DISTINCT talkgroup) AS n_talkgroups,
    count(DISTINCT radio_id) FILTER (radio_id > 0) AS n_radios,
    min(call_time) AS first_call,
    max(call_time) AS last_call
FROM described_calls
GROUP BY call_date
