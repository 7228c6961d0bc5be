"""Reference implementations of some built-in queries, in plain DuckDB SQL.

These queries enumerate every word window or compare full texts, so they are independent of the
operators' algorithms. They assume each table is a view of the same name and that ids are unique.
"""

SUBSTRING_DEDUP = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 35 AS complete
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, complete AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_DECONTAMINATION = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), words AS (
    SELECT is_item, id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           unnest(words) AS word
    FROM split
), tails AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), windows AS (
    SELECT is_item, id, place, size, array_to_string(ahead[:size], ' ') AS phrase
    FROM tails JOIN sizes ON size <= len(ahead)
    WHERE NOT is_item OR size = least(n_words, 10)
), hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id,
           unnest(range(found.place, found.place + found.size)) AS place
    FROM windows AS found JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT found.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""
