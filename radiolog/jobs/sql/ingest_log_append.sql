-- uses: split_polls
SELECT cbridge, fetched_at AS logged_at, update_number
FROM split_polls AS p
ANTI JOIN ingest_log AS l ON l.cbridge = p.cbridge AND l.logged_at = p.fetched_at
WHERE update_number IS NOT NULL AND len(done) > 0
