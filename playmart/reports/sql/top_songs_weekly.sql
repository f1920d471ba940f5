WITH counted AS (
    SELECT date_trunc('week', make_timestamp(ts * 1000))::DATE AS week_start, artist, song,
           count(*) AS plays, count(DISTINCT nullif(user_id, '')) AS listeners
    FROM staging_events
    WHERE page = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
), chart AS (
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist, song)::INT
               AS chart_position,
           artist, song, plays, listeners
    FROM counted QUALIFY chart_position <= 10
)
SELECT c.*, p.chart_position AS previous_position
FROM chart c
LEFT JOIN chart p ON p.week_start = c.week_start - 7 AND p.artist = c.artist AND p.song = c.song
