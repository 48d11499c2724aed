"""Unoptimised DuckDB SQL reference implementations of some of the predefined queries."""

BENCHMARK_CONTAMINATION = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), runs AS (
    SELECT is_item, id, n_words, place, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
), item_windows AS (
    SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 13)
), hits AS (
    SELECT d.id, w.item_id, unnest(range(d.place, d.place + len(w.run))) AS place
    FROM runs d JOIN item_windows w ON d.run[1] = w.run[1] AND d.run[1:len(w.run)] = w.run
    WHERE NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (id) WHERE NOT is_item
"""

TEXT_WITHOUT_REPEATED_PASSAGES = """
WITH bytes AS (
    SELECT doc_id, unnest(octets) AS octet, generate_subscripts(octets, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS octets FROM documents)
), strings AS (
    SELECT *, string_agg(octet, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM bytes
), repeats AS (
    SELECT doc_id, octet, place,
           length(string) = 100 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeated
    FROM strings
), covered AS (
    SELECT doc_id, octet, place,
           bool_or(repeated) OVER (in_order ROWS 49 PRECEDING) AS removed,
           bool_or(repeated) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows
    FROM repeats WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(octet, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
