SELECT e.session_id::BIGINT AS session_id, e.item_in_session::BIGINT AS item_in_session, song,
       last(artist ORDER BY row_id) AS artist, last(e.length ORDER BY row_id)::FLOAT AS length
FROM event_export e
WHERE e.artist <> '' AND song <> '' AND regexp_full_match(e.length, '[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(e.session_id, '[0-9]{1,18}') AND regexp_full_match(e.item_in_session, '[0-9]{1,18}')
GROUP BY 1, 2, 3
