-- Thirty equal-width bins over the observed distances within the default cap.
WITH distances AS (
    SELECT trip_distance AS distance
    FROM stored_trips
    WHERE pickup_datetime IS NOT NULL AND trip_distance BETWEEN 0 AND 30
), span AS (
    SELECT coalesce(min(distance) - CASE WHEN min(distance) = max(distance) THEN 0.5 ELSE 0 END, 0) AS lo,
        coalesce(max(distance) + CASE WHEN min(distance) = max(distance) THEN 0.5 ELSE 0 END, 1) AS hi
    FROM distances
), bins AS (
    SELECT bin::INTEGER AS bin, lo + bin * ((hi - lo) / 30) AS bin_start,
        CASE WHEN bin = 29 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 30) END AS bin_end
    FROM (SELECT *, unnest(range(30)) AS bin FROM span)
), histogram AS (
    SELECT bin, bin_start, bin_end, count(distance) AS trip_count
    FROM bins LEFT JOIN distances ON distance >= bin_start AND (distance < bin_end OR bin = 29)
    GROUP BY ALL
)
SELECT * FROM histogram ORDER BY bin
