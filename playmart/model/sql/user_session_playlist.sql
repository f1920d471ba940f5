SELECT e.item_in_session::BIGINT AS item_in_session, artist, song, first_name, last_name
FROM event_export e
WHERE artist <> '' AND regexp_full_match(e.item_in_session, '[0-9]{1,18}')
  AND regexp_full_match(user_id, '0{0,16}10') AND regexp_full_match(session_id, '0{0,15}182')
QUALIFY row_number() OVER (PARTITION BY e.item_in_session::BIGINT ORDER BY row_id DESC) = 1
ORDER BY 1
