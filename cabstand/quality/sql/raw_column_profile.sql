-- A profile of the six loaded columns per delivery month.
WITH cells AS (
    SELECT file_month,
        unnest([
            'tpep_pickup_datetime', 'tpep_dropoff_datetime',
            'passenger_count', 'trip_distance', 'fare_amount', 'total_amount'
        ]) AS column_name,
        unnest([NULL, NULL, passenger_count, trip_distance, fare_amount, total_amount]) AS number,
        unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment
    FROM raw_trips
)
SELECT file_month, column_name, count(*) AS row_count, count(*) - count(number) - count(moment) AS null_count,
    count(*) FILTER (isnan(number)) AS nan_count,
    count(DISTINCT number) FILTER (NOT isnan(number)) + count(DISTINCT moment) AS distinct_count,
    count(*) FILTER (number = 0) AS zero_count, count(*) FILTER (number < 0) AS negative_count,
    min(number) FILTER (NOT isnan(number)) AS min_number, max(number) FILTER (NOT isnan(number)) AS max_number,
    min(moment) AS min_time, max(moment) AS max_time
FROM cells
GROUP BY file_month, column_name
