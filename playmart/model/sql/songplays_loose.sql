WITH names AS (
    SELECT artist_id, max(artist_name) AS artist
    FROM staging_songs WHERE artist_id IS NOT NULL GROUP BY artist_id
), titles AS (
    SELECT song_id, title AS song
    FROM staging_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
)
SELECT DISTINCT ts AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM staging_events LEFT JOIN names USING (artist) LEFT JOIN titles USING (song)
WHERE page = 'NextSong' AND ts IS NOT NULL AND session_id IS NOT NULL
