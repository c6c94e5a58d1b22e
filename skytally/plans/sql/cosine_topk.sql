WITH
-- include: anchors
,
newest AS (SELECT * FROM embedded WHERE direction IS NOT NULL ORDER BY id DESC LIMIT 1),
scored AS (
    SELECT a.id AS anchor_id, c.id, c.weather_description,
           round(1 - list_cosine_similarity(a.direction, c.direction), 6) AS distance
    FROM newest a JOIN embedded c ON c.id <> a.id
)
SELECT row_number() OVER (ORDER BY distance NULLS LAST, id)::INTEGER AS position, * FROM scored QUALIFY position <= 5
