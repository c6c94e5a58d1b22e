WITH
-- include: latest
SELECT * FROM latest
