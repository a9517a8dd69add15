-- Each trip's measures, with 0 for a missing one.
SELECT id, coalesce(trip_distance, 0) AS trip_distance, coalesce(fare_amount, 0) AS fare_amount,
    coalesce(total_amount, 0) AS total_amount
FROM stored_trips
