WITH
-- include: daily
SELECT location_name, country, date, avg_temp,
       avg_temp - lag(avg_temp) OVER (PARTITION BY location_name ORDER BY date) AS temp_change_from_yesterday
FROM daily
