-- uses: heard_roster
SELECT * EXCLUDE (last_heard, surname, remarks), last_heard
FROM heard_roster
