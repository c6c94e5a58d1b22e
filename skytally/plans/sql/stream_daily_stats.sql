WITH
-- include: daily
SELECT * EXCLUDE country FROM daily
