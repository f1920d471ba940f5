SELECT artist_id, count(*) AS records, count(DISTINCT song_id) AS songs
FROM staging_songs
GROUP BY artist_id
