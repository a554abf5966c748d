-- Negative fares per UTC pickup day.
SELECT CAST(timezone('UTC', pickup_ts) AS DATE) AS pickup_date, count(*) AS negative_rows,
    min(fare_amount) AS min_fare, count(*) FILTER (WHERE fare_amount < -1000) AS below_threshold,
    sum(fare_amount) AS negative_total
FROM trips WHERE fare_amount < 0
GROUP BY CAST(timezone('UTC', pickup_ts) AS DATE)
