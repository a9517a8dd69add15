-- The raw trips that cleaning drops, with the columns that each one lacks.
WITH gaps AS (
    SELECT record_no, source_file, list_filter([
        CASE WHEN tpep_pickup_datetime IS NULL THEN 'tpep_pickup_datetime' END,
        CASE WHEN tpep_dropoff_datetime IS NULL THEN 'tpep_dropoff_datetime' END,
        CASE WHEN isnan(passenger_count) IS NOT FALSE THEN 'passenger_count' END,
        CASE WHEN isnan(trip_distance) IS NOT FALSE THEN 'trip_distance' END,
        CASE WHEN isnan(fare_amount) IS NOT FALSE THEN 'fare_amount' END,
        CASE WHEN isnan(total_amount) IS NOT FALSE THEN 'total_amount' END
    ], lambda name: name IS NOT NULL) AS names
    FROM raw_trips
)
SELECT record_no, source_file, array_to_string(names, ',') AS missing_columns, len(names)::INTEGER AS missing_count
FROM gaps
WHERE len(names) > 0
