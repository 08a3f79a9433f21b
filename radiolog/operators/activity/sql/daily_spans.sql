-- The time that each call is on air, in epoch microseconds, cut at UTC midnight.
-- uses: described_calls
SELECT
    call_id, peer_id,
    CAST(midnight AS DATE) AS span_date,
    greatest(epoch_us(call_time), epoch_us(midnight)) AS start_us,
    least(epoch_us(call_end), epoch_us(midnight + INTERVAL 1 DAY)) AS end_us
FROM (
    SELECT *, CAST(call_date + unnest([0, 1]) AS TIMESTAMP) AS midnight FROM described_calls
)
WHERE end_us > start_us
