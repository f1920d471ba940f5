SELECT 'users' AS table_name, user_id AS key_value,
       EXISTS (SELECT 1 FROM staging_events e WHERE e.user_id = gap.user_id) AS repaired
FROM (SELECT user_id FROM dw_songplays EXCEPT SELECT user_id FROM dw_users) gap
WHERE user_id IS NOT NULL
UNION ALL
SELECT 'songs', song_id, EXISTS (SELECT 1 FROM staging_songs s WHERE s.song_id = gap.song_id)
FROM (SELECT song_id FROM dw_songplays EXCEPT SELECT song_id FROM dw_songs) gap
WHERE song_id IS NOT NULL
UNION ALL
SELECT 'artists', artist_id, EXISTS (SELECT 1 FROM staging_songs s WHERE s.artist_id = gap.artist_id)
FROM (SELECT artist_id FROM dw_songplays EXCEPT SELECT artist_id FROM dw_artists) gap
WHERE artist_id IS NOT NULL
UNION ALL
SELECT 'time', start_time::VARCHAR, true
FROM (SELECT start_time FROM dw_songplays EXCEPT SELECT start_time FROM dw_time)
