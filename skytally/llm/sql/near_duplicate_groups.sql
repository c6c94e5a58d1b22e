WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
          FROM documents)
), sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingles
    FROM docs WHERE len(words) > 0
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = reached
)
SELECT doc_id, coalesce(len(shingles), 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) LEFT JOIN sets USING (doc_id)
