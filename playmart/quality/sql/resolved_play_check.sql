SELECT count(*) AS plays,
       count(*) FILTER (song_id IS NOT NULL AND artist_id IS NOT NULL) AS resolved,
       count(*) FILTER (song_id IS NOT NULL AND artist_id IS NULL) AS song_only,
       count(*) FILTER (song_id IS NULL AND artist_id IS NOT NULL) AS artist_only,
       count(*) FILTER (song_id IS NULL AND artist_id IS NULL) AS unresolved,
       resolved > 0 AS passed
FROM dw_songplays
