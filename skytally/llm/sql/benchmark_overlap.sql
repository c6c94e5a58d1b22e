WITH docs AS (
    SELECT doc_id, regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
          FROM documents)
), items AS (
    SELECT item_id, regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT item_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
          FROM benchmark)
), phrases AS (
    SELECT item_id, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, least(len(words), 10) AS size FROM items WHERE len(words) > 0)
), positions AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS start, unnest([words[i:i + 9] FOR i IN range(1, len(words) + 1)]) AS run
    FROM docs
), runs AS (
    SELECT doc_id, start, run[1:size] AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM phrases)) AS size FROM positions)
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS position FROM runs JOIN phrases USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
