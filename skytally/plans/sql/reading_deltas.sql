WITH
-- include: deltas
SELECT * EXCLUDE previous_time FROM deltas
