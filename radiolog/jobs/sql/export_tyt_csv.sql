-- uses: csv_contacts
SELECT
    contact_no AS record_no,
    radio_id,
    concat_ws(',', radio_id, array_to_string(fields[1:4], ','), '', fields[5]) AS record
FROM csv_contacts
