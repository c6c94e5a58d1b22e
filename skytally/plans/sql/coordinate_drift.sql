WITH compared AS (
    SELECT location_name, latitude AS lat, longitude AS lon,
           first_value(latitude) OVER w AS first_lat, first_value(longitude) OVER w AS first_lon
    FROM legacy_readings
    WINDOW w AS (PARTITION BY location_name ORDER BY id)
)
SELECT location_name, first_lat AS latitude, first_lon AS longitude, count(*) AS reading_count,
       count(DISTINCT (lat, lon)) AS distinct_points,
       count(*) FILTER (lat <> first_lat OR lon <> first_lon) AS moved_readings,
       max(2 * 6371 * asin(sqrt(
           pow(sin(radians(lat - first_lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(first_lat)) * pow(sin(radians(lon - first_lon) / 2), 2)
       ))) AS max_drift_km
FROM compared
GROUP BY ALL
