-- The NULL group of trips.passenger_count, absent when there is none.
SELECT passenger_count, count(*) AS n
FROM trips WHERE passenger_count IS NULL GROUP BY passenger_count
