-- uses: active_calls
SELECT * FROM active_calls
