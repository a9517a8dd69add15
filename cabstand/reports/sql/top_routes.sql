-- Each pickup zone's three busiest destinations, with their median distance and fare.
WITH complete AS (
    SELECT pickup_zone_id, dropoff_zone_id,
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        passenger_count, trip_distance, fare_amount, total_amount
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND NOT (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount))
), routes AS (
    SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trip_count,
        list(trip_distance ORDER BY trip_distance) AS distances, list(fare_amount ORDER BY fare_amount) AS fares
    FROM complete
    WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
    GROUP BY ALL
)
SELECT pickup_zone_id,
    (row_number() OVER (PARTITION BY pickup_zone_id ORDER BY trip_count DESC, dropoff_zone_id))::INTEGER AS route_rank,
    dropoff_zone_id, trip_count,
    (distances[(trip_count + 1) // 2] + distances[trip_count // 2 + 1]) / 2 AS median_distance,
    (fares[(trip_count + 1) // 2] + fares[trip_count // 2 + 1]) / 2 AS median_fare
FROM routes
QUALIFY route_rank <= 3
