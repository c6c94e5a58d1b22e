WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
           unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS run
    FROM docs
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS position
    FROM (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS position FROM docs)
    ANTI JOIN removed USING (doc_id, position)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
