-- Freshness of trips per pickup zone (known zones and unknown ids used by
-- trips) at 2024-01-31 02:00 UTC with a 25-hour limit.
WITH per_zone AS (
    SELECT pickup_zone AS zone_id, count(*) AS trips, max(pickup_ts) AS last_record_ts
    FROM trips WHERE pickup_zone IS NOT NULL GROUP BY 1
), ids AS (
    SELECT zone_id, true AS known FROM zones
    UNION
    SELECT zone_id, false FROM per_zone WHERE zone_id NOT IN (SELECT zone_id FROM zones)
), joined AS (
    SELECT i.zone_id, i.known, coalesce(p.trips, 0) AS trips, p.last_record_ts,
        (epoch_us(TIMESTAMPTZ '2024-01-31 02:00:00+00') - epoch_us(p.last_record_ts)) / 3600000000.0
            AS hours_since_last_record
    FROM ids i LEFT JOIN per_zone p USING (zone_id)
)
SELECT zone_id, known, trips, last_record_ts, hours_since_last_record,
    CASE WHEN hours_since_last_record > 25 THEN 'STALE' ELSE 'FRESH' END AS freshness_status
FROM joined
