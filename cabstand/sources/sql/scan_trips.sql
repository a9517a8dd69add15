-- The stored trips, as read from the trips table.
SELECT * FROM stored_trips
