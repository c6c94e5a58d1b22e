WITH
-- include: anchors
,
scored AS (
    SELECT a.location_name AS anchor_location, a.id AS anchor_id, c.id, c.location_name, c.reading_time,
           round(1 - list_cosine_similarity(a.direction, c.direction), 6) AS distance
    FROM anchors a JOIN embedded c ON c.id <> a.id
)
SELECT anchor_location,
       row_number() OVER (PARTITION BY anchor_id ORDER BY distance NULLS LAST, id)::INTEGER AS position,
       * EXCLUDE anchor_location
FROM scored
QUALIFY position <= 5
