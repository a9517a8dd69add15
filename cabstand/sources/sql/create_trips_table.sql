-- A new trips table filled with the stored trips.
SELECT * FROM stored_trips
