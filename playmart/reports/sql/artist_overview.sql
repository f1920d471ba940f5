SELECT artist_id, name, location, latitude, longitude,
       (SELECT count(DISTINCT song_id) FROM dw_songs s WHERE s.artist_id = a.artist_id) AS songs,
       (SELECT count(*) FROM dw_songplays p WHERE p.artist_id = a.artist_id) AS plays,
       (SELECT count(DISTINCT user_id) FROM dw_songplays p
        WHERE p.artist_id = a.artist_id AND user_id <> '') AS listeners
FROM dw_artists a
QUALIFY artist_key = max(artist_key) OVER (PARTITION BY artist_id)
