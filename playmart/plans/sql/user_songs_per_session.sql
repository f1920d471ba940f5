SELECT e.user_id::BIGINT AS user_id, e.session_id::BIGINT AS session_id,
       e.item_in_session::BIGINT AS item_in_session,
       last(artist ORDER BY row_id) AS artist, last(song ORDER BY row_id) AS song,
       last(first_name ORDER BY row_id) AS first_name, last(last_name ORDER BY row_id) AS last_name
FROM event_export e
WHERE e.artist <> '' AND regexp_full_match(e.user_id, '[0-9]{1,18}')
  AND regexp_full_match(e.session_id, '[0-9]{1,18}') AND regexp_full_match(e.item_in_session, '[0-9]{1,18}')
GROUP BY 1, 2, 3
