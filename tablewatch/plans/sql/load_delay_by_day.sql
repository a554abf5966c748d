-- Load delay after drop-off per UTC load day.
WITH delays AS (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date,
        (epoch_us(loaded_at) - epoch_us(dropoff_ts)) / 3600000000.0 AS delay
    FROM trips
)
SELECT load_date, count(*) AS rows, count(*) FILTER (WHERE delay > 1) AS late_1h,
    count(*) FILTER (WHERE delay > 24) AS late_24h, max(delay) AS max_delay_hours
FROM delays GROUP BY load_date
