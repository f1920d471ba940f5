SELECT * FROM dw_songplays
QUALIFY songplay_id = min(songplay_id) OVER (
    PARTITION BY start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
)
