-- uses: reply_graph
WITH RECURSIVE partners AS (
    SELECT there.from_radio_id AS radio_id, there.to_radio_id AS partner
    FROM reply_graph AS there
    JOIN reply_graph AS back
        ON back.from_radio_id = there.to_radio_id AND back.to_radio_id = there.from_radio_id
),
peeled (radio_id, partner, is_final) AS (
    SELECT *, false FROM partners
    UNION ALL
    SELECT radio_id, partner, bool_and(stays) OVER ()
    FROM (
        SELECT
            *,
            least(count(*) OVER (PARTITION BY radio_id), count(*) OVER (PARTITION BY partner)) >= 5
                AS stays
        FROM peeled
        WHERE NOT is_final
    )
    QUALIFY stays
)
SELECT radio_id, count(*) AS n_partners, count(is_final) AS n_core_partners
FROM partners
LEFT JOIN (FROM peeled WHERE is_final) USING (radio_id, partner)
GROUP BY radio_id
HAVING n_core_partners > 0
