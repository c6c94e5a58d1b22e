WITH winners AS (
    SELECT r.id, s.temperature_c, s.humidity_percent, s.wind_speed_kmh, s.fetched_at AS corrected_at
    FROM staged_readings s JOIN weather_readings r USING (location_id, reading_time)
    WHERE s.fetched_at IS NOT NULL AND (r.fetched_at IS NULL OR s.fetched_at > r.fetched_at)
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY s.fetched_at DESC, stage_id DESC) = 1
), measures AS (
    SELECT * FROM winners
    UNION ALL
    SELECT id, temperature_c, humidity_percent, wind_speed_kmh, NULL FROM weather_readings ANTI JOIN winners USING (id)
)
SELECT name AS location_name, country, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, reading_time,
       m.temperature_c::DOUBLE AS temperature_c, m.humidity_percent::BIGINT AS humidity_percent,
       m.wind_speed_kmh::DOUBLE AS wind_speed_kmh, fetched_at, corrected_at
FROM measures m JOIN weather_readings r USING (id) JOIN locations l ON l.id = r.location_id
