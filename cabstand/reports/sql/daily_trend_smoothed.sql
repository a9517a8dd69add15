-- Daily trips with a seven-day mean and month-to-date totals.
WITH days AS (
    SELECT pickup_datetime::DATE AS trip_date, count(*) AS trip_count, sum(total_amount) AS revenue
    FROM stored_trips
    WHERE pickup_datetime IS NOT NULL
    GROUP BY trip_date
)
SELECT trip_date, trip_count,
    sum(trip_count) OVER (ORDER BY trip_date RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS avg_trips_7d,
    (sum(trip_count) OVER month_to_date)::BIGINT AS month_trips,
    coalesce(round(sum(revenue) OVER month_to_date, 2), 0) AS month_revenue
FROM days
WINDOW month_to_date AS (PARTITION BY date_trunc('month', trip_date) ORDER BY trip_date)
