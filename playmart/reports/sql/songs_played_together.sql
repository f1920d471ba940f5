WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS sessions
    FROM (SELECT DISTINCT session_id, song_id FROM dw_songplays WHERE song_id IS NOT NULL)
), pairs AS (
    SELECT a.song_id, b.song_id AS other_song_id, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS overlap
    FROM members a JOIN members b ON a.session_id = b.session_id AND a.song_id <> b.song_id
    GROUP BY a.song_id, b.song_id, a.sessions, b.sessions
)
SELECT song_id,
       row_number() OVER (PARTITION BY song_id ORDER BY shared_sessions DESC, other_song_id)::INT
           AS neighbour_rank,
       other_song_id, shared_sessions, overlap
FROM pairs
QUALIFY neighbour_rank <= 10
