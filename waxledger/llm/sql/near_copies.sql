-- The least id that each document reaches through texts that share 80% of their runs of four words.
WITH RECURSIVE shingles AS (
    SELECT DISTINCT
        doc_id,
        translate(
            string_agg(word, ' ') OVER ahead,
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS shingle
    FROM document_words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place = 1 OR place + 3 <= n_words
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id AS src, other.doc_id AS dst
    FROM sized AS one
    JOIN sized AS other USING (shingle)
    GROUP BY src, dst, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON other_id = src
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other_id) AS component_id,
    doc_id = min(other_id) AS kept
FROM reached
GROUP BY doc_id
