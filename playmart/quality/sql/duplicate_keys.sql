SELECT 'users' AS table_name, user_id AS key_value, count(*) AS copies,
       count(DISTINCT (user_id, first_name, last_name, gender, level)) AS versions
FROM dw_users GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'songs', song_id, count(*), count(DISTINCT (song_id, title, artist_id, year, duration))
FROM dw_songs GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*), count(DISTINCT (artist_id, name, location, latitude, longitude))
FROM dw_artists GROUP BY artist_id HAVING count(*) > 1
UNION ALL
SELECT 'time', start_time::VARCHAR, count(*), count(DISTINCT (hour, day, week, month, year, weekday))
FROM dw_time GROUP BY start_time HAVING count(*) > 1
