WITH
-- include: ingested
SELECT * FROM ingested
