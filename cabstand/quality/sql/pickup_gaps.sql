-- Neighbouring pickups that are more than 30 minutes apart.
WITH neighbours AS (
    SELECT lag(pickup_datetime) OVER (ORDER BY pickup_datetime) AS gap_start, pickup_datetime AS gap_end
    FROM stored_trips
)
SELECT *, date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds FROM neighbours WHERE gap_seconds > 1800
