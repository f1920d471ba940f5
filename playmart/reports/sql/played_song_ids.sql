SELECT DISTINCT song_id FROM dw_songplays ORDER BY song_id NULLS LAST
