-- The stored trips with a passenger count, a distance and a fare.
SELECT *
FROM stored_trips
WHERE passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL
