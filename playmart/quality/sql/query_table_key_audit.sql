WITH typed AS (
    SELECT nullif(song, '') AS song,
           CASE WHEN regexp_full_match(user_id, '[0-9]{1,18}') THEN user_id::BIGINT END AS u,
           CASE WHEN regexp_full_match(session_id, '[0-9]{1,18}') THEN session_id::BIGINT END AS s,
           CASE WHEN regexp_full_match(item_in_session, '[0-9]{1,18}')
                THEN item_in_session::BIGINT END AS i
    FROM event_export WHERE artist <> ''
), keyed(table_name, head, tail) AS (
    SELECT 'songs_per_session', s::VARCHAR, i || '/' || song FROM typed
    UNION ALL SELECT 'user_songs_per_session', u || '/' || s, i::VARCHAR FROM typed
    UNION ALL SELECT 'users_per_song', song, u::VARCHAR FROM typed
), grouped AS (
    SELECT table_name, head, count(*) AS n, count(DISTINCT tail) AS tails
    FROM keyed WHERE head IS NOT NULL AND tail IS NOT NULL GROUP BY ALL
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS input_rows,
       coalesce(sum(tails), 0)::BIGINT AS distinct_keys,
       coalesce(sum(n - tails), 0)::BIGINT AS overwritten_rows,
       count(head) AS partition_count,
       coalesce(max(tails), 0) AS largest_partition
FROM (VALUES ('songs_per_session'), ('user_songs_per_session'), ('users_per_song')) t(table_name)
LEFT JOIN grouped USING (table_name)
GROUP BY table_name
