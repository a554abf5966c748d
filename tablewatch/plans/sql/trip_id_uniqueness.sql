-- Uniqueness of trips.trip_id: repeated key values and their extra rows.
WITH repeated AS (
    SELECT trip_id, count(*) AS n FROM trips
    WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
)
SELECT 'unique' AS test_type, 'trips' AS model_name, 'trip_id' AS column_name,
    count(*) AS failures, coalesce(sum(n) - count(*), 0) AS extra_rows,
    CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM repeated
