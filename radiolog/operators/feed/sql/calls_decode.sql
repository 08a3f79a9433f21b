-- uses: judged_records, talkgroup_rules
SELECT
    cbridge, fetched_at, section, pos, call_time, duration,
    fields[3] AS source_peer,
    peer_id,
    fields[4] AS source_radio,
    radio_id,
    fields[5] AS dest_group,
    list_reduce(
        aliases,
        lambda label, pair: [replace(label[1], pair[1], pair[2])],
        [regexp_replace(fields[5], routing_suffix, '')]
    )[1] AS talkgroup,
    fields[7] AS site,
    rssi, loss_rate
FROM judged_records, talkgroup_rules
WHERE reason IS NULL
