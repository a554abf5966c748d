-- Values of each load day's trips against those of the seven days before:
-- half the summed difference of shares for codes, the greatest difference of
-- cumulated shares for amounts.
WITH dated AS (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS d, * FROM trips
), entries AS (
    SELECT d, 'vendor_code' AS c, vendor_code AS code, NULL::DOUBLE AS amount, false AS measured FROM dated
    UNION ALL SELECT d, 'payment_type', payment_type, NULL, false FROM dated
    UNION ALL SELECT d, 'store_flag', store_flag, NULL, false FROM dated
    UNION ALL SELECT d, 'pickup_zone', pickup_zone::VARCHAR, NULL, false FROM dated
    UNION ALL SELECT d, 'dropoff_zone', dropoff_zone::VARCHAR, NULL, false FROM dated
    UNION ALL SELECT d, 'passenger_count', passenger_count::VARCHAR, NULL, false FROM dated
    UNION ALL SELECT d, 'trip_distance', NULL, trip_distance, true FROM dated
    UNION ALL SELECT d, 'fare_amount', NULL, fare_amount, true FROM dated
    UNION ALL SELECT d, 'tip_amount', NULL, tip_amount, true FROM dated
    UNION ALL SELECT d, 'total_amount', NULL, total_amount, true FROM dated
), counts AS (
    SELECT d, c, code, amount, measured, count(*) AS n FROM entries GROUP BY ALL
), sizes AS (
    SELECT a.d, a.n, coalesce(sum(b.n), 0)::BIGINT AS b
    FROM (SELECT d, count(*) AS n FROM dated GROUP BY d) a
    LEFT JOIN (SELECT d, count(*) AS n FROM dated GROUP BY d) b ON b.d BETWEEN a.d - 7 AND a.d - 1
    GROUP BY a.d, a.n
), pairs AS (
    SELECT s.d, s.n AS rows, s.b, c, code, amount, measured,
        coalesce(sum(k.n) FILTER (k.d = s.d), 0)::HUGEINT AS own, coalesce(sum(k.n) FILTER (k.d < s.d), 0)::HUGEINT AS before
    FROM sizes s JOIN counts k ON k.d BETWEEN s.d - 7 AND s.d GROUP BY ALL
), gaps AS (
    SELECT d, c, rows, b, sum(abs(own * b - before * rows)) AS gap, 2 AS weight FROM pairs WHERE NOT measured GROUP BY ALL
    UNION ALL
    SELECT d, c, rows, b, max(abs(own * b - before * rows)), 1 FROM (
        SELECT d, c, rows, b,
            sum(own) OVER (PARTITION BY d, c ORDER BY amount NULLS FIRST) AS own,
            sum(before) OVER (PARTITION BY d, c ORDER BY amount NULLS FIRST) AS before
        FROM pairs WHERE measured) GROUP BY ALL
)
SELECT d AS load_date, c AS column_name, rows, b AS baseline_rows,
    CASE WHEN b > 0 THEN gap::DOUBLE / (weight * rows * b) END AS distance,
    CASE WHEN b = 0 THEN 'BASELINE' WHEN gap * 5 > weight * rows * b THEN 'DRIFT_DETECTED' ELSE 'NORMAL' END AS drift_status
FROM gaps
