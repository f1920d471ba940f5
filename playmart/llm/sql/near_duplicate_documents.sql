WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST) AS n, doc_id, text, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT n, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
    UNION
    SELECT n, [text] FROM texts WHERE len(words) = 0 AND text <> ''
), sized AS (
    SELECT n, shingle, count(*) OVER (PARTITION BY n) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.n, b.n AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.n <> b.n
    GROUP BY a.n, b.n, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached(n, other) AS (
    SELECT n, n FROM texts
    UNION
    SELECT reached.n, links.other FROM reached JOIN links ON reached.other = links.n
), classes AS (
    SELECT n, min(other) AS head FROM reached GROUP BY n
)
SELECT own.doc_id, heads.doc_id AS class_id,
    (SELECT count(*) FROM links WHERE links.n = own.n) AS n_links, own.n = head AS kept
FROM texts own JOIN classes ON own.n = classes.n JOIN texts heads ON heads.n = head
