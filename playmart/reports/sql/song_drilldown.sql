WITH song AS (
    SELECT * FROM dw_songs
    QUALIFY row_number() OVER (
        PARTITION BY song_id ORDER BY title NULLS LAST, year NULLS LAST, duration NULLS LAST
    ) = 1
), artist AS (
    SELECT * FROM dw_artists
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_key DESC) = 1
)
SELECT p.*, s.title, s.year, s.duration, a.name AS artist_name, a.location AS artist_location
FROM dw_songplays p
LEFT JOIN song s ON s.song_id = p.song_id
LEFT JOIN artist a ON a.artist_id = p.artist_id
WHERE p.song_id = 'SOJWVWMY7E5D0C052F'
