-- uses: reply_graph
WITH RECURSIVE radios AS (
    SELECT radio_id, sum(sent) AS sent, sum(got) AS got, count(*) OVER () AS n
    FROM (
        SELECT from_radio_id AS radio_id, n_replies AS sent, 0 AS got FROM reply_graph
        UNION ALL
        SELECT to_radio_id, 0, n_replies FROM reply_graph
    )
    GROUP BY radio_id
),
scores (step, radio_id, sent, n, score) AS (
    SELECT 0, radio_id, sent, n, 1 / n FROM radios
    UNION ALL
    SELECT
        step + 1, radio_id, sent, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(sum(score) FILTER (sent = 0) OVER (), 0) / n)
    FROM scores
    LEFT JOIN (
        SELECT to_radio_id AS radio_id, sum(score * n_replies / sent) AS received
        FROM scores
        JOIN reply_graph ON from_radio_id = scores.radio_id
        GROUP BY to_radio_id
    ) USING (radio_id)
    WHERE step < 20
)
SELECT radio_id, score, CAST(got AS BIGINT) AS replies_received
FROM scores
JOIN radios USING (radio_id)
WHERE step = 20
