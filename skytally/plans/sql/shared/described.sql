-- Every reading with its sentence.
described AS (
    SELECT *,
           CASE WHEN temperature_c >= 35 THEN 'very hot' WHEN temperature_c >= 28 THEN 'hot'
                WHEN temperature_c >= 20 THEN 'mild' WHEN temperature_c >= 10 THEN 'cool'
                WHEN temperature_c < 10 THEN 'cold' END
           || ' weather, '
           || CASE WHEN humidity_percent >= 80 THEN 'very humid' WHEN humidity_percent >= 60 THEN 'humid'
                   WHEN humidity_percent >= 40 THEN 'moderate humidity' WHEN humidity_percent < 40 THEN 'dry' END
           || ', with '
           || CASE WHEN wind_speed_kmh >= 40 THEN 'strong winds' WHEN wind_speed_kmh >= 20 THEN 'moderate winds'
                   WHEN wind_speed_kmh >= 5 THEN 'light winds' WHEN wind_speed_kmh < 5 THEN 'calm winds' END
           AS weather_description
    FROM weather_readings
)
