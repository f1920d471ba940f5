SELECT p.song_id, p.artist_id, count(*) AS plays, min(p.songplay_id) AS first_songplay_id,
       credited.artist_id AS credited_artist_id
FROM dw_songplays p
JOIN (SELECT song_id, min(artist_id) AS artist_id FROM dw_songs GROUP BY song_id) credited
  ON credited.song_id = p.song_id
WHERE p.artist_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dw_songs s WHERE s.song_id = p.song_id AND s.artist_id = p.artist_id)
GROUP BY p.song_id, p.artist_id, credited.artist_id
