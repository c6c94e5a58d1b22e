WITH
-- include: flat
SELECT *, row_number() OVER (PARTITION BY country_choice ORDER BY location_name) AS position
FROM (SELECT country AS country_choice, location_name FROM flat UNION SELECT NULL, location_name FROM flat)
