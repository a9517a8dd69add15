-- The 20 trips with a pickup that were loaded first.
SELECT * FROM stored_trips WHERE pickup_datetime IS NOT NULL ORDER BY id LIMIT 20
