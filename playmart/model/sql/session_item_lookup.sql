SELECT artist, song, length::FLOAT AS length
FROM event_export
WHERE artist <> '' AND song <> '' AND regexp_full_match(length, '[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(session_id, '0{0,15}338') AND regexp_full_match(item_in_session, '0{0,17}4')
QUALIFY row_number() OVER (PARTITION BY song ORDER BY row_id DESC) = 1
