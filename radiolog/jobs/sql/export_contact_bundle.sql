-- uses: exportable_contacts, export_roster_json
SELECT
    unnest(['tyt_csv', 'anytone_csv']) AS file_format,
    count(*) AS n_entries,
    count(*) AS n_with_callsign,
    arg_min(radio_id, contact_no) AS first_radio_id,
    arg_max(radio_id, contact_no) AS last_radio_id
FROM exportable_contacts
UNION ALL
SELECT
    'roster_json',
    count(*),
    count(*) FILTER (callsign <> ''),
    arg_min(radio_id, element_no),
    arg_max(radio_id, element_no)
FROM export_roster_json
