SELECT song_id, title, artist_id, year, duration
FROM staging_songs
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY stage_song_id) = 1
