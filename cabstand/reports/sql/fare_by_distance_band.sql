-- Typical fares for each one-mile band.
SELECT ceil(trip_distance)::INTEGER AS distance_band, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    quantile_cont(fare_amount, 0.5) AS median_fare, quantile_cont(fare_amount, 0.9) AS p90_fare,
    sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM stored_trips
WHERE pickup_datetime IS NOT NULL
    AND trip_distance > 0 AND trip_distance <= 30 AND fare_amount > 0 AND fare_amount <= 150
GROUP BY distance_band
