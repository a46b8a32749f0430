"""DuckDB reference queries for some of the ``jobs``, run on views named after the input tables."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), sets AS (
    SELECT doc_id, list_sort(list_distinct(list_transform(
        range(1, if(len(w) = 0, 1, greatest(len(w) - 3, 2))),
        lambda i: array_to_string(w[i:i + 4], ' ')))) AS shingles
    FROM words
), classes AS (
    SELECT doc_id, shingles, len(shingles) AS n_shingles,
           if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS class_id
    FROM sets
), postings AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM classes WHERE doc_id = class_id
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached(class_id, other) AS (
    SELECT class_id, class_id FROM classes
    UNION
    SELECT class_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, class_id
FROM classes JOIN reached USING (class_id)
GROUP BY doc_id, n_shingles, class_id
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(w), 13) AS width FROM words WHERE is_item AND len(w) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(w) - width + 2)) AS first_word,
           unnest(list_transform(range(1, len(w) - width + 2),
                                 lambda i: array_to_string(w[i:i + width - 1], ' '))) AS run
    FROM words JOIN widths ON NOT is_item OR width = least(len(w), 13)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first_word, d.first_word + d.width)) AS word
    FROM runs d JOIN runs i ON d.run = i.run AND i.is_item AND NOT d.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(w), false) AS contaminated
FROM words LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""
