-- Load batches of trips: what each brought that no earlier one had, and the
-- earlier batch that it has most trips in common with.
WITH batches AS (
    SELECT batch_id, min(loaded_at) AS first_at, max(loaded_at) AS last_at, count(*) AS n,
        row_number() OVER (ORDER BY min(loaded_at), batch_id) AS place
    FROM trips GROUP BY batch_id
), held AS (
    SELECT DISTINCT trip_id, batch_id, place FROM trips JOIN batches USING (batch_id)
), own AS (
    SELECT batch_id, count(*) AS trips, count(*) FILTER (place = first_place) AS new_trips
    FROM (SELECT *, min(place) OVER (PARTITION BY trip_id) AS first_place FROM held) GROUP BY batch_id
), shared AS (
    SELECT a.batch_id, b.batch_id AS source, count(*) AS n,
        row_number() OVER (PARTITION BY a.batch_id ORDER BY count(*) DESC, b.place) AS best
    FROM held a JOIN held b ON a.trip_id = b.trip_id AND b.place < a.place
    GROUP BY a.batch_id, b.batch_id, b.place
)
SELECT b.batch_id, first_at AS first_loaded_at, last_at AS last_loaded_at, b.n AS rows, trips, new_trips,
    source AS source_batch_id, coalesce(s.n, 0) AS shared_trips
FROM batches b JOIN own USING (batch_id) LEFT JOIN shared s ON s.batch_id = b.batch_id AND best = 1
