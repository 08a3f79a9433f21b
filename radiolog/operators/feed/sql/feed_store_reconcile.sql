-- uses: first_deliveries
SELECT
    call_time, source_peer, source_radio, dest_group, call_id,
    CASE
        WHEN call_id IS NULL THEN 'missing'
        WHEN d.duration = c.duration
            AND d.site = c.site
            AND d.rssi IS NOT DISTINCT FROM nullif(c.rssi, 'NaN')
            AND d.loss_rate IS NOT DISTINCT FROM nullif(c.loss_rate, 'NaN')
            THEN 'same'
        ELSE 'differs'
    END AS status
FROM first_deliveries AS d
LEFT JOIN calls AS c USING (call_time, source_peer, source_radio, dest_group)
