WITH
-- include: anchors
,
scored AS (
    SELECT a.id AS anchor_id, c.* EXCLUDE direction,
           round(1 - list_cosine_similarity(a.direction, c.direction), 6) AS distance
    FROM anchors a JOIN embedded c ON c.id <> a.id
    WHERE a.location_name = 'Port Ozrevane'
)
SELECT row_number() OVER (ORDER BY distance NULLS LAST, id)::INTEGER AS position, * FROM scored QUALIFY position <= 5
