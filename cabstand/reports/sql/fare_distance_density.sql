-- Trips per cell of one mile by five dollars.
SELECT ceil(trip_distance)::INTEGER AS distance_to, (5 * greatest(ceil(fare_amount / 5), 1))::INTEGER AS fare_to,
    count(*) AS trip_count
FROM stored_trips
WHERE pickup_datetime IS NOT NULL
    AND trip_distance > 0 AND trip_distance <= 30 AND fare_amount > 0 AND fare_amount <= 150
GROUP BY ALL
