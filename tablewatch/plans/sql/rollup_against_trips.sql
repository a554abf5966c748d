-- The daily rollup beside the latest version of each trip, by date.
WITH versions AS (
    SELECT * FROM trips
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC NULLS LAST, batch_id DESC NULLS LAST,
        pickup_ts DESC NULLS LAST, total_amount DESC NULLS LAST) = 1
), facts AS (
    SELECT CAST(timezone('UTC', pickup_ts) AS DATE) AS trip_date, count(*) AS fact_trips, sum(total_amount) AS fact_revenue
    FROM versions WHERE pickup_ts IS NOT NULL GROUP BY 1
), rolled AS (
    SELECT trip_date, trip_count, total_revenue, count(*) OVER (PARTITION BY trip_date) AS rollup_rows
    FROM daily_trips
    QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY refreshed_at DESC NULLS LAST, trip_count DESC NULLS LAST,
        total_revenue DESC NULLS LAST) = 1
)
SELECT trip_date, coalesce(rollup_rows, 0) AS rollup_rows, trip_count AS rollup_trips, coalesce(fact_trips, 0) AS fact_trips,
    trip_count - coalesce(fact_trips, 0) AS trip_gap, total_revenue AS rollup_revenue, fact_revenue
FROM facts FULL JOIN rolled USING (trip_date)
