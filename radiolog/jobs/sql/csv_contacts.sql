-- The contacts with their callsign, name, city, state and country written as CSV fields.
-- uses: exportable_contacts
SELECT
    contact_no, radio_id,
    list_transform([callsign, name, city, state, country], lambda detail: CASE
        WHEN detail IS NULL THEN ''
        WHEN detail = '' OR regexp_matches(detail, '[,"\r\n]')
            THEN '"' || replace(detail, '"', '""') || '"'
        ELSE detail
    END) AS fields
FROM exportable_contacts
