SELECT name, country, latitude, longitude, false AS created FROM locations
UNION ALL
SELECT location_name, NULL, latitude, longitude, true
FROM legacy_readings
WHERE location_name NOT IN (SELECT name FROM locations)
QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY id) = 1
