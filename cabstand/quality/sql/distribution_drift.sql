-- The widest gap between the cumulative shares of stored and delivered values, tried at every value.
WITH both_sides AS (
    SELECT file_month, true AS is_new, [passenger_count, trip_distance, fare_amount, total_amount] AS numbers
    FROM raw_trips
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT file_month) FROM raw_trips)), false,
        [passenger_count, trip_distance, fare_amount, total_amount]
    FROM stored_trips
), cells AS (
    SELECT file_month, is_new, unnest(numbers) AS number,
        unnest(['passenger_count', 'trip_distance', 'fare_amount', 'total_amount']) AS column_name
    FROM both_sides
), counts AS (
    SELECT file_month, column_name, number,
        count(*) FILTER (isfinite(number) AND NOT is_new) AS olds, count(*) FILTER (isfinite(number) AND is_new) AS news
    FROM cells
    GROUP BY ALL
), shares AS (
    SELECT *, sum(olds) OVER up_to / nullif(sum(olds) OVER whole, 0) AS old_share,
        sum(news) OVER up_to / nullif(sum(news) OVER whole, 0) AS new_share
    FROM counts
    WINDOW whole AS (PARTITION BY file_month, column_name), up_to AS (whole ORDER BY number)
)
SELECT file_month, column_name, sum(olds)::BIGINT AS old_count, sum(news)::BIGINT AS new_count,
    max(abs(old_share - new_share)) AS max_gap
FROM shares
GROUP BY ALL
