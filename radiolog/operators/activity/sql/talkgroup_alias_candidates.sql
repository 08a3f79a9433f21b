-- uses: described_calls
WITH spellings AS (
    SELECT
        talkgroup,
        regexp_replace(lower(talkgroup), ' [12] *\z|[ \p{P}]', '', 'g') AS stem,
        count(*) AS n_calls
    FROM described_calls
    GROUP BY talkgroup
)
SELECT
    talkgroup, n_calls,
    first_value(talkgroup) OVER alike AS main_talkgroup,
    first_value(n_calls) OVER alike AS main_calls
FROM spellings
WHERE stem <> ''
WINDOW alike AS (PARTITION BY stem ORDER BY n_calls DESC, talkgroup)
QUALIFY talkgroup <> main_talkgroup
