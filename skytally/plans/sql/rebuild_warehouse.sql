WITH
-- include: store_rows
SELECT * FROM store_rows
