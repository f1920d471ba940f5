WITH tracks AS (
    SELECT artist, song, length, count(*) AS plays
    FROM staging_events
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, s.song_id, s.artist_id, abs(s.duration - t.length)::DECIMAL(10, 5) AS length_gap
FROM tracks t
LEFT JOIN (SELECT * FROM staging_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) s
  ON regexp_replace(trim(lower(s.artist_name), ' '), ' +', ' ', 'g')
       = regexp_replace(trim(lower(t.artist), ' '), ' +', ' ', 'g')
 AND regexp_replace(trim(lower(s.title), ' '), ' +', ' ', 'g')
       = regexp_replace(trim(lower(t.song), ' '), ' +', ' ', 'g')
 AND abs(s.duration - t.length) <= 2
QUALIFY row_number() OVER (
    PARTITION BY t.artist, t.song, t.length ORDER BY length_gap, s.song_id, s.artist_id
) = 1
