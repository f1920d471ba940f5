WITH records AS (
    SELECT 'log' AS feed, path, line_no, line AS raw_text FROM log_lines
    UNION ALL SELECT 'song', path, 1, body FROM song_files
), parsed AS (
    SELECT *, CASE WHEN json_valid(raw_text) THEN raw_text::JSON END AS doc
    FROM records WHERE regexp_matches(raw_text, '\S')
), number_fields(feed, field, kind) AS (
    VALUES ('log', 'itemInSession', 'int'), ('log', 'status', 'int'), ('log', 'sessionId', 'bigint'),
           ('log', 'ts', 'bigint'), ('log', 'length', 'seconds'), ('log', 'registration', 'double'),
           ('song', 'num_songs', 'int'), ('song', 'year', 'int'), ('song', 'duration', 'seconds'),
           ('song', 'artist_latitude', 'double'), ('song', 'artist_longitude', 'double')
), checked AS (
    SELECT *, CASE
        WHEN (doc ->> field) IS NULL THEN true
        WHEN json_type(doc, field) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN false
        WHEN kind = 'double' THEN true
        WHEN kind = 'seconds' THEN try_cast(doc ->> field AS DECIMAL(10, 5)) IS NOT NULL
        WHEN json_type(doc, field) = 'DOUBLE' THEN false
        WHEN kind = 'int' THEN try_cast(doc ->> field AS INT) IS NOT NULL
        ELSE try_cast(doc ->> field AS BIGINT) IS NOT NULL
    END AS fits
    FROM parsed JOIN number_fields USING (feed)
    WHERE json_type(doc) = 'OBJECT'
)
SELECT feed, path, line_no, 'not_object' AS reason, raw_text
FROM parsed WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT DISTINCT feed, path, line_no, 'bad_number', raw_text FROM checked WHERE NOT fits
