WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY session_id, item_in_session) - 1 AS repeats
    FROM staging_events WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY event_id) = 1
)
SELECT session_id, count(*) AS items, sum(repeats)::BIGINT AS repeated_rows,
       max(item_in_session)::BIGINT - min(item_in_session) + 1 - count(*) AS missing_items,
       count(*) FILTER (page = 'NextSong') AS plays, count(DISTINCT nullif(user_id, '')) AS users,
       min(ts) AS start_ts, max(ts) AS end_ts,
       first(page ORDER BY item_in_session) AS entry_page, last(page ORDER BY item_in_session) AS exit_page
FROM kept
GROUP BY session_id
