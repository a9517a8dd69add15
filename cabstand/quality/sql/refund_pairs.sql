-- Each refund with the matching charge that has the same turn by id.
WITH turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY pickup_datetime, dropoff_datetime, trip_distance, fare_amount, total_amount ORDER BY id
    ) AS turn
    FROM stored_trips
), charges AS (
    SELECT * FROM turns WHERE total_amount > 0 AND NOT isnan(trip_distance) AND NOT isnan(fare_amount)
)
SELECT refund.id AS refund_id, charge.id AS charge_id, refund.total_amount AS refund_amount
FROM turns AS refund LEFT JOIN charges AS charge
    ON charge.pickup_datetime = refund.pickup_datetime AND charge.dropoff_datetime = refund.dropoff_datetime
    AND charge.trip_distance = refund.trip_distance AND charge.fare_amount = -refund.fare_amount
    AND charge.total_amount = -refund.total_amount AND charge.turn = refund.turn
WHERE refund.total_amount < 0
