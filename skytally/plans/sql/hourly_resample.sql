WITH grid AS (
    SELECT location_id, 3600000000 * hour AS at, unnest([1, 2, 3]) AS measure
    FROM (
        SELECT location_id, first, last, unnest(generate_series(first // 3600000000 - 1, last // 3600000000 + 1)) AS hour
        FROM (SELECT location_id, min(epoch_us(reading_time)) AS first, max(epoch_us(reading_time)) AS last
              FROM weather_readings GROUP BY location_id)
    )
    WHERE 3600000000 * hour BETWEEN first AND last
), points AS (
    SELECT * FROM (
        SELECT location_id, epoch_us(reading_time) AS at, unnest([1, 2, 3]) AS measure,
               unnest([temperature_c::DOUBLE, humidity_percent, wind_speed_kmh]) AS value
        FROM weather_readings
    )
    WHERE value IS NOT NULL
), lines AS (
    SELECT g.*, CASE WHEN b.at = g.at THEN b.value
                     WHEN a.at - b.at <= 3 * 3600000000
                     THEN b.value + (a.value - b.value) * ((g.at - b.at) / (a.at - b.at)) END AS value
    FROM grid g
    ASOF LEFT JOIN points b ON b.location_id = g.location_id AND b.measure = g.measure AND b.at <= g.at
    ASOF LEFT JOIN points a ON a.location_id = g.location_id AND a.measure = g.measure AND a.at > g.at
)
SELECT name AS location_name, make_timestamptz(lines.at) AS grid_time,
       max(value) FILTER (measure = 1) AS temperature_c, max(value) FILTER (measure = 2) AS humidity_percent,
       max(value) FILTER (measure = 3) AS wind_speed_kmh
FROM lines JOIN locations ON id = location_id
GROUP BY name, lines.at
