WITH staged(subject, id) AS (
    SELECT 'users', user_id FROM staging_events
    UNION ALL SELECT 'songs', song_id FROM staging_songs
    UNION ALL SELECT 'artists', artist_id FROM staging_songs
), kept(subject, id) AS (
    SELECT 'users', user_id FROM dw_users
    UNION ALL SELECT 'songs', song_id FROM dw_songs
    UNION ALL SELECT 'artists', artist_id FROM dw_artists
), missing AS (
    SELECT * FROM staged EXCEPT SELECT * FROM kept
), extra AS (
    SELECT * FROM kept EXCEPT SELECT * FROM staged
), counted AS (
    SELECT s.subject,
           (SELECT count(id) FROM staged WHERE subject = s.subject) AS source_values,
           (SELECT count(DISTINCT id) FROM staged WHERE subject = s.subject) AS source_keys,
           (SELECT count(*) FROM kept WHERE subject = s.subject) AS target_rows,
           (SELECT count(id) FROM missing WHERE subject = s.subject) AS missing_keys,
           (SELECT count(id) FROM extra WHERE subject = s.subject) AS extra_keys
    FROM (VALUES ('users'), ('songs'), ('artists')) s(subject)
)
SELECT *, source_keys = target_rows AS passed FROM counted
