WITH
-- include: checked
SELECT record_id, is_valid,
       [error FOR error IN [
           {'field': 'temperature_c', 'reason': temperature_error},
           {'field': 'humidity_percent', 'reason': humidity_error},
           {'field': 'wind_speed_kmh', 'reason': wind_error},
           {'field': 'reading_time', 'reason': time_error},
           {'field': 'location_name', 'reason': name_error}
       ] IF error.reason IS NOT NULL] AS errors
FROM checked
