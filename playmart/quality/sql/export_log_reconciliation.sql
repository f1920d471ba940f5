WITH exported AS (
    SELECT session_id::BIGINT AS s, item_in_session::BIGINT AS i, artist, level, page, song, user_id
    FROM event_export
    WHERE regexp_full_match(session_id, '[0-9]{1,18}') AND regexp_full_match(item_in_session, '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY s, i ORDER BY row_id DESC) = 1
), in_log AS (
    SELECT session_id AS s, item_in_session::BIGINT AS i, artist, level, page, song, user_id
    FROM staging_events
    WHERE item_in_session IS NOT NULL AND session_id IN (SELECT s FROM exported)
    QUALIFY row_number() OVER (PARTITION BY s, i ORDER BY event_id DESC) = 1
), compared AS (
    SELECT coalesce(e.s, l.s) AS session_id, coalesce(e.i, l.i) AS item_in_session,
           CASE WHEN l.s IS NULL THEN 'only_export' WHEN e.s IS NULL THEN 'only_log'
                ELSE 'differs' END AS finding,
           CASE WHEN finding = 'differs' THEN concat_ws(',',
               CASE WHEN coalesce(e.artist, '') <> coalesce(l.artist, '') THEN 'artist' END,
               CASE WHEN coalesce(e.level, '') <> coalesce(l.level, '') THEN 'level' END,
               CASE WHEN coalesce(e.page, '') <> coalesce(l.page, '') THEN 'page' END,
               CASE WHEN coalesce(e.song, '') <> coalesce(l.song, '') THEN 'song' END,
               CASE WHEN coalesce(e.user_id, '') <> coalesce(l.user_id, '') THEN 'user_id' END
           ) END AS differing_fields
    FROM exported e FULL JOIN in_log l ON e.s = l.s AND e.i = l.i
)
SELECT * FROM compared WHERE differing_fields IS DISTINCT FROM ''
