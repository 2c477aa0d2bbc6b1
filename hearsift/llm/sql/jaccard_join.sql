-- The overlap of every two documents that share a 4-word shingle, and the closure of their links.
WITH RECURSIVE docs AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = 4 OR place = 1
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other, 2 * overlap = a.size + b.size AS is_copy
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 85 * (a.size + b.size - overlap)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
),
components AS (
    SELECT doc_id, min(reached) AS component_id, count(*) AS component_size FROM reach GROUP BY ALL
),
copies AS (SELECT one AS doc_id, min(other) AS set_id FROM links WHERE is_copy GROUP BY ALL)
SELECT doc_id, size AS n_shingles, component_id, coalesce(set_id, doc_id) AS set_id, component_size
FROM sizes JOIN components USING (doc_id) LEFT JOIN copies USING (doc_id)
