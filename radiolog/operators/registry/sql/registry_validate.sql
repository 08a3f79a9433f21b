-- uses: parsed_pages, registry_scan
SELECT page_id, -1 AS pos, snapshot_ts, 'bad_page' AS reason
FROM parsed_pages
WHERE users IS NULL
UNION ALL
SELECT
    page_id, pos, snapshot_ts,
    CASE
        WHEN radio_id IS NULL THEN 'bad_id'
        WHEN callsign IS NULL THEN 'no_callsign'
        WHEN length(callsign) > 16 THEN 'long_callsign'
    END AS reason
FROM registry_scan
WHERE reason IS NOT NULL
