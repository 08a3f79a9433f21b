-- uses: described_calls
WITH marked AS (
    SELECT
        *,
        coalesce(epoch_us(call_time) - epoch_us(lag(call_time) OVER turns) <= 500000, false)
            AS is_echo
    FROM described_calls
    WHERE radio_id > 0
    WINDOW turns AS (PARTITION BY radio_id, talkgroup ORDER BY call_time, call_id)
)
SELECT
    call_id, radio_id, talkgroup,
    last_value(CASE WHEN NOT is_echo THEN call_id END IGNORE NULLS) OVER turns AS original_call_id,
    (epoch_us(call_time) - max(epoch_us(call_time)) FILTER (NOT is_echo) OVER turns) // 1000
        AS offset_ms
FROM marked
WINDOW turns AS (PARTITION BY radio_id, talkgroup ORDER BY call_time, call_id)
QUALIFY is_echo
