-- uses: calls_since
SELECT *
FROM calls_since
WHERE lower(talkgroup) = 'oregon'
