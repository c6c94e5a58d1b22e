WITH RECURSIVE placed AS (
    SELECT id, radians(latitude) AS north, radians(longitude) AS east
    FROM locations
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
links AS (
    SELECT a.id, b.id AS other
    FROM placed a JOIN placed b ON b.north BETWEEN a.north - 0.001 AND a.north + 0.001
    WHERE pow(sin((a.north - b.north) / 2), 2) + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)
          <= pow(sin(2 / 6371 / 2), 2)
),
reachable AS (
    SELECT id, id AS other FROM locations
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT id, name, min(other) AS group_id, count(*) AS group_size FROM locations JOIN reachable USING (id) GROUP BY ALL
