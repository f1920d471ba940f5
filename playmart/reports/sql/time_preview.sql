SELECT * FROM dw_time ORDER BY start_time LIMIT 5
