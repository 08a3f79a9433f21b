-- uses: calls_decode, split_polls
SELECT cbridge, pos, fetched_at, * EXCLUDE (cbridge, pos, fetched_at, section)
FROM calls_decode
SEMI JOIN (
    SELECT cbridge, max(fetched_at) AS fetched_at FROM split_polls WHERE is_usable GROUP BY cbridge
) USING (cbridge, fetched_at)
WHERE section = 'active'
