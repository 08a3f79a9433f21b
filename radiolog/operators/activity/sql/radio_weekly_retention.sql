WITH active AS (
    SELECT DISTINCT
        radio_id,
        CAST(date_trunc('week', timezone('UTC', call_time)) AS DATE) AS monday,
        min(monday) OVER (PARTITION BY radio_id) AS cohort_week
    FROM calls
    WHERE radio_id > 0 AND call_time < TIMESTAMPTZ '2023-12-25 00:00:00+00'
),
grid AS (
    SELECT
        cohort_week,
        CAST(unnest(generate_series(0, (DATE '2023-12-18' - cohort_week) // 7)) AS INTEGER)
            AS weeks_later,
        count(DISTINCT radio_id) AS cohort_size
    FROM active
    GROUP BY cohort_week
)
SELECT grid.*, count(radio_id) AS n_active, count(radio_id) / cohort_size AS retention
FROM grid
LEFT JOIN active
    ON active.cohort_week = grid.cohort_week AND monday = grid.cohort_week + 7 * weeks_later
GROUP BY grid.cohort_week, weeks_later, cohort_size
