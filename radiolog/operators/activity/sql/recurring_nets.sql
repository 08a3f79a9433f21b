-- uses: described_calls
WITH slotted AS (
    SELECT
        talkgroup, radio_id,
        date_trunc('hour', timezone('America/Los_Angeles', call_time)) AS meeting,
        CAST(isodow(meeting) AS INTEGER) AS local_weekday,
        CAST(hour(meeting) AS INTEGER) AS local_hour,
        count(*) OVER (PARTITION BY talkgroup) AS all_calls
    FROM described_calls
    WHERE radio_id > 0
),
attended AS (
    FROM slotted QUALIFY count(DISTINCT radio_id) OVER (PARTITION BY talkgroup, meeting) >= 5
),
weighed AS (
    SELECT *, count(*) OVER (PARTITION BY talkgroup, local_weekday, local_hour, radio_id) AS own_calls
    FROM attended
)
SELECT
    talkgroup, local_weekday, local_hour,
    count(DISTINCT meeting) AS n_meetings,
    count(*) AS n_calls,
    count(DISTINCT radio_id) AS n_radios,
    first(radio_id ORDER BY own_calls DESC, radio_id) AS lead_radio_id
FROM weighed
GROUP BY talkgroup, local_weekday, local_hour
HAVING n_meetings >= 6 AND 20 * n_calls >= max(all_calls)
