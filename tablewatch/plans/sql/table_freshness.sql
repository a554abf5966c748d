-- Latest record time and age of each monitored table at 2024-01-31 02:00 UTC.
WITH latest AS (
    SELECT 'trips' AS table_name, max(pickup_ts) AS last_record_ts FROM trips
    UNION ALL
    SELECT 'daily_trips', timezone('UTC', CAST(max(trip_date) AS TIMESTAMP)) FROM daily_trips
)
SELECT
    table_name,
    last_record_ts,
    TIMESTAMPTZ '2024-01-31 02:00:00+00' AS checked_at,
    (epoch_us(TIMESTAMPTZ '2024-01-31 02:00:00+00') - epoch_us(last_record_ts)) / 3600000000.0
        AS hours_since_last_record,
    CASE WHEN (epoch_us(TIMESTAMPTZ '2024-01-31 02:00:00+00') - epoch_us(last_record_ts))
              / 3600000000.0 > 25 THEN 'STALE' ELSE 'FRESH' END AS freshness_status
FROM latest
