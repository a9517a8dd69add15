-- Demand, fare and passengers for each of the week's 168 hours.
WITH week AS (
    SELECT (range // 24 + 1)::INTEGER AS pickup_weekday, (range % 24)::INTEGER AS pickup_hour FROM range(168)
)
SELECT pickup_weekday, pickup_hour, count(id) AS trip_count,
    count(id) / nullif(sum(count(id)) OVER (PARTITION BY pickup_weekday), 0) AS weekday_share,
    avg(fare_amount) AS avg_fare, avg(passenger_count) AS avg_passengers
FROM week LEFT JOIN stored_trips ON pickup_weekday = isodow(pickup_datetime) AND pickup_hour = hour(pickup_datetime)
GROUP BY pickup_weekday, pickup_hour
