-- Daily trips per pickup zone in January 2024 (to the 30th) against the
-- zone's mean over the previous seven days with trips.
WITH counts AS (
    SELECT pickup_zone, CAST(timezone('UTC', pickup_ts) AS DATE) AS trip_date, count(*) AS trip_count
    FROM trips
    WHERE pickup_zone IS NOT NULL
      AND pickup_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
      AND pickup_ts < TIMESTAMPTZ '2024-01-31 00:00:00+00'
    GROUP BY ALL
), scored AS (
    SELECT c.pickup_zone, c.trip_date, c.trip_count, count(h.trip_count) AS k,
        sum(h.trip_count) AS s
    FROM counts c LEFT JOIN counts h
      ON h.pickup_zone = c.pickup_zone AND h.trip_date BETWEEN c.trip_date - 7 AND c.trip_date - 1
    GROUP BY ALL
)
SELECT pickup_zone, trip_date, trip_count,
    CASE WHEN k = 0 THEN NULL ELSE s / k END AS avg_7day_count,
    CASE WHEN k = 0 THEN 'BASELINE'
         WHEN abs(trip_count * k - s) * 5 > s THEN 'DRIFT_DETECTED'
         ELSE 'NORMAL' END AS drift_status
FROM scored
