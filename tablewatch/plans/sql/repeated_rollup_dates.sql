-- Dates held by more than one daily rollup row.
SELECT trip_date, count(*) AS n, count(DISTINCT trip_count) AS distinct_counts,
    max(refreshed_at) AS latest_refresh
FROM daily_trips WHERE trip_date IS NOT NULL
GROUP BY trip_date HAVING count(*) > 1
