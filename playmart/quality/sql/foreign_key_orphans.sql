WITH orphans(column_name, missing_value, songplay_id) AS (
    SELECT 'user_id', user_id, songplay_id FROM dw_songplays ANTI JOIN dw_users USING (user_id)
    UNION ALL
    SELECT 'song_id', song_id, songplay_id FROM dw_songplays ANTI JOIN dw_songs USING (song_id)
    UNION ALL
    SELECT 'artist_id', artist_id, songplay_id FROM dw_songplays ANTI JOIN dw_artists USING (artist_id)
    UNION ALL
    SELECT 'start_time', start_time::VARCHAR, songplay_id
    FROM dw_songplays ANTI JOIN dw_time USING (start_time)
)
SELECT column_name, missing_value, count(*) AS plays, min(songplay_id) AS first_songplay_id
FROM orphans
WHERE missing_value IS NOT NULL
GROUP BY ALL
