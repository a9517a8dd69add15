-- Each week's figures and their change from the week before.
WITH weeks AS (
    SELECT date_trunc('week', pickup_datetime)::DATE AS week_start, count(*) AS total_trips,
        avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
        coalesce(round(sum(total_amount), 2), 0) AS total_revenue
    FROM stored_trips
    WHERE pickup_datetime IS NOT NULL
    GROUP BY week_start
)
SELECT this.*, this.total_trips - earlier.total_trips AS trips_change,
    round(this.total_revenue - earlier.total_revenue, 2) AS revenue_change
FROM weeks AS this LEFT JOIN weeks AS earlier ON earlier.week_start = this.week_start - 7
