-- Trip ids stored more than once: copies, distinct copies, batches and
-- load-time span.
WITH copies AS (
    SELECT trip_id, count(*) AS rows, count(DISTINCT batch_id) AS batches,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM trips GROUP BY trip_id HAVING count(*) > 1
), distinct_copies AS (
    SELECT trip_id, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM trips) GROUP BY trip_id
)
SELECT c.trip_id, c.rows, d.distinct_rows, c.batches, c.first_loaded_at, c.last_loaded_at
FROM copies c JOIN distinct_copies d USING (trip_id)
