WITH kept AS (
    SELECT * FROM staging_events
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND item_in_session IS NOT NULL
      AND artist IS NOT NULL AND song IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY event_id) = 1
), steps AS (
    SELECT artist, song, lead(artist) OVER in_session AS next_artist, lead(song) OVER in_session AS next_song
    FROM kept WINDOW in_session AS (PARTITION BY session_id ORDER BY item_in_session)
)
SELECT artist, song, next_artist, next_song, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS probability
FROM steps
WHERE next_song IS NOT NULL
GROUP BY artist, song, next_artist, next_song
