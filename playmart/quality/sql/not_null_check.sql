WITH plays AS (
    SELECT * FROM staging_events WHERE page = 'NextSong'
), counted(target_column, rows_checked, filled) AS (
    SELECT 'songplays.start_time', count(*), count(ts) FROM plays
    UNION ALL SELECT 'songplays.user_id', count(*), count(user_id) FROM plays
    UNION ALL SELECT 'songplays.session_id', count(*), count(session_id) FROM plays
    UNION ALL SELECT 'users.last_name', count(*), count(last_name) FROM plays
    UNION ALL SELECT 'users.user_id', count(*), count(user_id) FROM staging_events
    UNION ALL SELECT 'time.start_time', count(*), count(ts) FROM staging_events
    UNION ALL SELECT 'songs.song_id', count(*), count(song_id) FROM staging_songs
    UNION ALL SELECT 'songs.title', count(*), count(title) FROM staging_songs
    UNION ALL SELECT 'songs.artist_id', count(*), count(artist_id) FROM staging_songs
    UNION ALL SELECT 'artists.artist_id', count(*), count(artist_id) FROM staging_songs
    UNION ALL SELECT 'artists.name', count(*), count(artist_name) FROM staging_songs
)
SELECT target_column, rows_checked, rows_checked - filled AS null_rows, rows_checked = filled AS passed
FROM counted
