-- Trips whose fare is over three interquartile ranges outside their distance band's quartiles.
WITH banded AS (
    SELECT id, ceil(trip_distance)::INTEGER AS distance_band, fare_amount
    FROM stored_trips
    WHERE trip_distance > 0 AND trip_distance <= 30 AND fare_amount > 0 AND isfinite(fare_amount)
), quartiles AS (
    SELECT distance_band, fares[ceil(len(fares) / 4)::BIGINT] AS q1, fares[ceil(3 * len(fares) / 4)::BIGINT] AS q3
    FROM (SELECT distance_band, list(fare_amount ORDER BY fare_amount) AS fares FROM banded GROUP BY ALL)
)
SELECT id, distance_band, fare_amount, q1, q3, CASE WHEN fare_amount < q1 THEN 'low' ELSE 'high' END AS side
FROM banded JOIN quartiles USING (distance_band)
WHERE fare_amount < q1 - 3 * (q3 - q1) - 0.005 OR fare_amount > q3 + 3 * (q3 - q1) + 0.005
