WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), passages AS (
    SELECT DISTINCT item_id, words[i:i + 9] AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS i FROM items)
    WHERE len(words) > 0
), runs AS (
    SELECT n, unnest(range(1, len(words) - width + 2)) AS i,
        unnest([words[j:j + width - 1] FOR j IN range(1, len(words) - width + 2)]) AS passage
    FROM texts JOIN (SELECT DISTINCT len(passage) AS width FROM passages) ON width <= len(words)
), hits AS (
    SELECT n, item_id, unnest(range(i, i + len(passage))) AS word
    FROM runs JOIN passages USING (passage)
), findings AS (
    SELECT n, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS listed
    FROM hits GROUP BY n
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, findings.n IS NOT NULL AS contaminated
FROM texts LEFT JOIN findings ON texts.n = findings.n
