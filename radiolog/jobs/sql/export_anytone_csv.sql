-- uses: csv_contacts
SELECT
    CAST(0 AS BIGINT) AS record_no,
    'No.,Radio ID,Callsign,Name,City,State,Country,Remarks,Call Type,Call Alert' AS record
UNION ALL
SELECT
    contact_no,
    replace(
        concat_ws(',', contact_no, radio_id, array_to_string(fields, ','), '', 'Private Call', 'None'),
        chr(10),
        chr(13) || chr(10)
    )
FROM csv_contacts
