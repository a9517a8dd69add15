-- Totals and fares per mile, rounded to 15 significant digits and then to cents.
SELECT id,
    coalesce(round(TRY_CAST(printf('%.15g', total) AS DECIMAL(38, 15)), 2)::DOUBLE, total) AS total_amount,
    coalesce(round(TRY_CAST(printf('%.15g', rate) AS DECIMAL(38, 15)), 2)::DOUBLE, rate) AS fare_per_mile
FROM (SELECT id, total_amount AS total, fare_amount / nullif(trip_distance, 0) AS rate FROM stored_trips)
