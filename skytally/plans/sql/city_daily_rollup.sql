WITH
-- include: daily
SELECT split_part(location_name, ' - ', 1) AS city, date, count(*) AS points,
       sum(d.reading_count)::BIGINT AS reading_count, avg(d.avg_temp) AS avg_temp,
       max(d.avg_temp) - min(d.avg_temp) AS temp_spread
FROM daily d
GROUP BY ALL
