WITH songs AS (
    SELECT song_id, min(year) FILTER (year > 0) // 10 * 10 AS decade,
           (SELECT count(*) FROM dw_songplays p WHERE p.song_id = s.song_id) AS n
    FROM dw_songs s GROUP BY song_id
)
SELECT decade, count(*) AS songs, count(*) FILTER (n > 0) AS played_songs,
       count(*) FILTER (n = 0) AS unplayed_songs, sum(n)::BIGINT AS plays
FROM songs
GROUP BY decade
