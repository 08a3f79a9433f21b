-- uses: described_calls, talkgroup_rules
WITH revised AS (
    SELECT
        routing_suffix,
        list_filter(aliases, lambda pair: pair[1] <> 'Idaho 1')
            || [['Longhaul 2', 'Longhaul'], ['Storm Watch 2', 'Storm Watch']] AS aliases
    FROM talkgroup_rules
)
SELECT
    call_id, dest_group,
    talkgroup AS old_talkgroup,
    list_reduce(
        aliases,
        lambda label, pair: [replace(label[1], pair[1], pair[2])],
        [regexp_replace(dest_group, routing_suffix, '')]
    )[1] AS new_talkgroup
FROM described_calls, revised
WHERE new_talkgroup <> old_talkgroup
