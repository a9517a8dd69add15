-- The stored trips of a pickup date range, both days in full.
SELECT * FROM stored_trips WHERE pickup_datetime::DATE BETWEEN DATE '2024-11-10' AND DATE '2025-01-24'
