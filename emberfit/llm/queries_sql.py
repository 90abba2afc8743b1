"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH hashed AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
    WHERE doc_id IS NOT NULL
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
    WHERE doc_id IS NOT NULL
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(
               ' ', word, lead(word) OVER run, lead(word, 2) OVER run, lead(word, 3) OVER run
           ) AS shingle
    FROM placed
    WINDOW run AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS n_shared
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one_id, other_id
    FROM shared JOIN sizes one ON one.doc_id = one_id JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * n_shared >= 85 * (one.n_shingles + other.n_shingles - n_shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other_id FROM reach JOIN links ON reached = one_id
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id)
GROUP BY ALL
"""
