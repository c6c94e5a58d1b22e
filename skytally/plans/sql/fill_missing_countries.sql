WITH agreed AS (
    SELECT name, any_value(country) AS listed
    FROM poll_points
    WHERE length(country) <= 100
    GROUP BY name
    HAVING count(DISTINCT country) = 1
)
SELECT l.* REPLACE (coalesce(l.country, listed) AS country), l.country IS NULL AND listed IS NOT NULL AS was_filled
FROM locations l LEFT JOIN agreed USING (name)
