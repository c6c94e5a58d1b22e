WITH
-- include: latest
SELECT location_name, row_number() OVER (ORDER BY location_name) AS position, * EXCLUDE location_name FROM latest
