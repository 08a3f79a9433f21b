SELECT 'calls' AS table_name, *
FROM (
    SELECT
        count(*) - count(call_id) AS "call_id is filled",
        count(*) - count(call_time) AS "call_time is filled",
        count(*) - count(duration) AS "duration is filled",
        count(*) - count(source_peer) AS "source_peer is filled",
        count(*) - count(peer_id) AS "peer_id is filled",
        count(*) - count(source_radio) AS "source_radio is filled",
        count(*) - count(radio_id) AS "radio_id is filled",
        count(*) - count(dest_group) AS "dest_group is filled",
        count(*) - count(site) AS "site is filled",
        count(*) FILTER (
            peer_id IS DISTINCT FROM
                TRY_CAST(coalesce(regexp_extract_all(source_peer, '[0-9]{4,}')[1], '-1') AS INT)
        ) AS "peer_id is the id in source_peer",
        count(*) FILTER (
            radio_id IS DISTINCT FROM
                TRY_CAST(coalesce(regexp_extract_all(source_radio, '[0-9]{4,}')[1], '-1') AS INT)
        ) AS "radio_id is the id in source_radio",
        count(*) - count(DISTINCT [call_id]) AS "call_id is unique",
        count(*) - count(DISTINCT (call_time, source_peer, source_radio, dest_group))
            AS "natural key is unique"
    FROM calls
) UNPIVOT (n_violations FOR rule IN (COLUMNS(*)))
UNION ALL
SELECT 'ingest_log' AS table_name, *
FROM (
    SELECT
        count(*) - count(log_id) AS "log_id is filled",
        count(*) - count(logged_at) AS "logged_at is filled",
        count(*) - count(update_number) AS "update_number is filled",
        count(*) - count(cbridge) AS "cbridge is filled",
        count(*) - count(DISTINCT [log_id]) AS "log_id is unique"
    FROM ingest_log
) UNPIVOT (n_violations FOR rule IN (COLUMNS(*)))
UNION ALL
SELECT 'registry_history' AS table_name, *
FROM (
    SELECT
        count(*) - count(version_id) AS "version_id is filled",
        count(*) - count(radio_id) AS "radio_id is filled",
        count(*) - count(callsign) AS "callsign is filled",
        count(*) - count(updated_ts) AS "updated_ts is filled",
        count(*) FILTER (length(callsign) > 16) AS "callsign is not too long",
        count(*) - count(DISTINCT [version_id]) AS "version_id is unique",
        count(*) - count(DISTINCT (
            radio_id,
            callsign,
            [nullif(detail, '') FOR detail IN [name, surname, city, state, country, remarks]]
        )) AS "content is unique"
    FROM registry_history
) UNPIVOT (n_violations FOR rule IN (COLUMNS(*)))
