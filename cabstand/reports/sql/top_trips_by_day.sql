-- Each date's ten highest finite totals.
SELECT pickup_datetime::DATE AS trip_date,
    (row_number() OVER (PARTITION BY trip_date ORDER BY total_amount DESC, id))::INTEGER AS day_rank,
    id, trip_distance, fare_amount, total_amount
FROM stored_trips
WHERE pickup_datetime IS NOT NULL AND isfinite(total_amount)
QUALIFY day_rank <= 10
