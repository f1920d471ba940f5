SELECT e.user_id::BIGINT AS user_id, first_name, last_name
FROM event_export e
WHERE song = 'Paper Clocks Of Velmora' AND artist <> '' AND regexp_full_match(e.user_id, '[0-9]{1,18}')
QUALIFY row_number() OVER (PARTITION BY e.user_id::BIGINT ORDER BY row_id DESC) = 1
ORDER BY 1
