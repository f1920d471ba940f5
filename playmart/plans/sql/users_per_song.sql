SELECT song, e.user_id::BIGINT AS user_id,
       last(first_name ORDER BY row_id) AS first_name, last(last_name ORDER BY row_id) AS last_name
FROM event_export e
WHERE artist <> '' AND song <> '' AND regexp_full_match(e.user_id, '[0-9]{1,18}')
GROUP BY 1, 2
