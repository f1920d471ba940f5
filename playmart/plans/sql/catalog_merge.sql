WITH songs AS (
    SELECT song_id, title, artist_id, year, duration, false AS song_inserted FROM dw_songs
    UNION ALL
    SELECT song_id, title, artist_id, year, duration, true
    FROM staging_songs ANTI JOIN dw_songs USING (song_id) WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY stage_song_id) = 1
), artists AS (
    SELECT artist_id, last(name ORDER BY artist_key) AS artist_name, false AS inserted
    FROM dw_artists GROUP BY artist_id
    UNION ALL
    SELECT artist_id, first(artist_name ORDER BY stage_song_id), true
    FROM staging_songs ANTI JOIN dw_artists USING (artist_id) GROUP BY artist_id
)
SELECT s.*, a.artist_name, coalesce(a.inserted, false) AS artist_inserted
FROM songs s LEFT JOIN artists a ON a.artist_id = s.artist_id
