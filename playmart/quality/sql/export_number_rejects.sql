WITH fields AS (
    SELECT row_id,
           unnest(['user_id', 'session_id', 'item_in_session', 'length']) AS field_name,
           unnest([user_id, session_id, item_in_session, length]) AS raw_value
    FROM event_export WHERE artist <> ''
)
SELECT *, CASE WHEN raw_value IS NULL THEN 'missing' WHEN raw_value = '' THEN 'empty'
               ELSE 'malformed' END AS reason
FROM fields
WHERE raw_value IS NULL OR NOT CASE field_name
    WHEN 'length' THEN regexp_full_match(raw_value, '[0-9]+(\.[0-9]+)?')
    ELSE regexp_full_match(raw_value, '[0-9]{1,18}') END
