WITH
-- include: daily
SELECT location_name, date, reading_count FROM daily
