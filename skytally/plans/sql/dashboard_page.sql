WITH history AS (
    SELECT * FROM weather_readings r JOIN locations l ON l.id = r.location_id
), listed AS (
    SELECT DISTINCT name FROM history WHERE country = 'Velmorrath'
), shown AS (
    SELECT *, row_number() OVER (ORDER BY reading_time) AS place, count(*) OVER () AS reading_count
    FROM history
    WHERE name = (SELECT name FROM listed ORDER BY name <> 'Port Ozrevane', name LIMIT 1)
)
SELECT 'countries' AS section, row_number() OVER (ORDER BY country) AS position, country AS label,
       NULL::TIMESTAMPTZ AS reading_time, NULL::DOUBLE AS value
FROM (SELECT DISTINCT country FROM history WHERE country IS NOT NULL)
UNION ALL
SELECT 'locations', row_number() OVER (ORDER BY name), name, NULL, NULL FROM listed
UNION ALL
SELECT 'summary', unnest([1, 2, 3, 4]), unnest(['temperature_c', 'humidity_percent', 'wind_speed_kmh', 'reading_count']),
       reading_time, unnest([temperature_c::DOUBLE, humidity_percent, wind_speed_kmh, reading_count])
FROM shown WHERE place = reading_count
UNION ALL
SELECT unnest(['temperature_c', 'humidity_percent', 'wind_speed_kmh']), place, name,
       reading_time, unnest([temperature_c::DOUBLE, humidity_percent, wind_speed_kmh])
FROM shown
