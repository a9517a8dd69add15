-- The most trips under way in each hour, from one sweep over all pickups, dropoffs and hour starts.
WITH rides AS (
    SELECT * FROM stored_trips WHERE dropoff_datetime > pickup_datetime
), changes (instant, change) AS (
    SELECT pickup_datetime, 1 FROM rides
    UNION ALL
    SELECT dropoff_datetime, -1 FROM rides
    UNION ALL
    SELECT unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR)), 0 FROM rides
), levels AS (
    SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS under_way FROM changes GROUP BY instant
)
SELECT date_trunc('hour', instant) AS hour_start, under_way::BIGINT AS peak_trips, instant AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY under_way DESC, instant) = 1
