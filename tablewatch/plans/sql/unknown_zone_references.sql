-- Trips rows whose pickup or dropoff zone is not a known zone.
SELECT 'relationships' AS test_type, 'trips' AS model_name, 'pickup_zone' AS column_name,
    'zones.zone_id' AS parent, count(*) AS failures,
    CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM trips t
WHERE t.pickup_zone IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM zones z WHERE z.zone_id = t.pickup_zone)
UNION ALL
SELECT 'relationships', 'trips', 'dropoff_zone', 'zones.zone_id', count(*),
    CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END
FROM trips t
WHERE t.dropoff_zone IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM zones z WHERE z.zone_id = t.dropoff_zone)
