-- Every reading with its location's attributes.
flat AS (
    SELECT r.id, location_id, name AS location_name, country, latitude, longitude,
           reading_time, temperature_c, humidity_percent, wind_speed_kmh, fetched_at
    FROM weather_readings r JOIN locations l ON l.id = r.location_id
)
