WITH
-- include: flat
SELECT country, row_number() OVER (ORDER BY country)::INTEGER AS position
FROM (SELECT DISTINCT country FROM flat WHERE country IS NOT NULL)
