-- How totals differ from the sum of their finite charges, per delivery month and fleet.
WITH checked AS (
    SELECT file_month, fleet_code,
        [fare_amount, extra_amount, tax_amount, tip_amount, tolls_amount, surcharge_amount, 0] AS charges,
        round(total_amount - list_sum(list_filter(charges, lambda charge: isfinite(charge))), 2) AS difference
    FROM raw_trips
    WHERE isfinite(total_amount)
)
SELECT file_month, fleet_code, count(*) AS checked_trips, count(*) FILTER (difference > 0) AS over_trips,
    count(*) FILTER (difference < 0) AS under_trips, round(sum(difference), 2) AS net_difference
FROM checked
GROUP BY ALL
