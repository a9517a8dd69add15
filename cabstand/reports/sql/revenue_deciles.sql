-- Ten equal groups of trips by ascending total, with their revenue.
WITH placed AS (
    SELECT total_amount, 10 * (row_number() OVER (ORDER BY total_amount) - 1) // count(*) OVER () + 1 AS decile
    FROM stored_trips
    WHERE pickup_datetime IS NOT NULL AND isfinite(total_amount)
), deciles AS (
    SELECT decile::INTEGER AS decile, count(*) AS trip_count, min(total_amount) AS min_total,
        max(total_amount) AS max_total, round(sum(total_amount), 2) AS revenue
    FROM placed
    GROUP BY ALL
)
SELECT *, revenue / nullif(round(sum(revenue) OVER (), 2), 0) AS revenue_share FROM deciles
