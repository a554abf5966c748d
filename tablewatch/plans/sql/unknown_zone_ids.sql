-- Unknown zone ids used by trips, with pickup and dropoff row counts.
WITH used AS (
    SELECT pickup_zone AS zone_id, 1 AS p, 0 AS d FROM trips WHERE pickup_zone IS NOT NULL
    UNION ALL
    SELECT dropoff_zone, 0, 1 FROM trips WHERE dropoff_zone IS NOT NULL
)
SELECT zone_id, sum(p) AS pickup_rows, sum(d) AS dropoff_rows
FROM used
WHERE zone_id NOT IN (SELECT zone_id FROM zones)
GROUP BY zone_id
