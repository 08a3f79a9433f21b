WITH RECURSIVE holdings AS (
    SELECT DISTINCT radio_id, nullif(upper(trim(callsign, ' ')), '') AS held FROM registry_history
),
reachable (radio_id, other) AS (
    SELECT radio_id, radio_id FROM holdings
    UNION
    SELECT reachable.radio_id, b.radio_id
    FROM reachable
    JOIN holdings AS a ON a.radio_id = reachable.other
    JOIN holdings AS b ON b.held = a.held
),
members AS (SELECT radio_id, min(other) AS group_id FROM reachable GROUP BY radio_id)
SELECT DISTINCT
    radio_id, group_id,
    count(DISTINCT radio_id) OVER (PARTITION BY group_id) AS n_radios,
    count(DISTINCT held) OVER (PARTITION BY group_id) AS n_callsigns
FROM members
JOIN holdings USING (radio_id)
