-- For documents with unique ids.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                                      lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM (SELECT doc_id, len(words) AS size, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY start <= greatest(size - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id AS near, b.doc_id AS far FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY 1, 2, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS near FROM texts UNION SELECT doc_id, far FROM reached JOIN links USING (near)
)
SELECT doc_id, n_shingles, min(near) AS component_id, doc_id = min(near) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY 1, 2
