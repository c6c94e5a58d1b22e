WITH
-- include: flat
,
totals AS (
    SELECT location_name, country, stddev_samp(temperature_c) AS deviation,
           nullif(count(temperature_c), 0) AS known, (sum(temperature_c) * 100)::BIGINT AS hundredths
    FROM flat
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT location_name, country, round(deviation::DECIMAL(18, 12), 2)::DECIMAL(6, 2) AS temp_std_dev,
       (sign(hundredths) * ((2 * abs(hundredths) + known) // (2 * known)) * 0.01)::DECIMAL(6, 2) AS avg_temp
FROM totals
