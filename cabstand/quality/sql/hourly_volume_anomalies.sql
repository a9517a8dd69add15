-- Hours whose trips are far from the median of their weekday and hour.
WITH hours AS (
    SELECT unnest(range(midnight, midnight + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT pickup_datetime::DATE::TIMESTAMP AS midnight FROM stored_trips)
), counts AS (
    SELECT hour_start, count(id) AS trip_count,
        median(count(id)) OVER (PARTITION BY isodow(hour_start), hour(hour_start)) AS usual_count
    FROM hours LEFT JOIN stored_trips ON hour_start = date_trunc('hour', pickup_datetime)
    GROUP BY hour_start
)
SELECT *, CASE WHEN trip_count > usual_count THEN 'surge' ELSE 'slump' END AS direction
FROM counts
WHERE abs(trip_count - usual_count) > greatest(usual_count / 2, 4 * sqrt(usual_count + 1))
