-- Stale monitored tables at 2024-01-31 02:00 UTC, stalest first.
WITH latest AS (
    SELECT 'trips' AS table_name, max(pickup_ts) AS last_record_ts FROM trips
    UNION ALL
    SELECT 'daily_trips', timezone('UTC', CAST(max(trip_date) AS TIMESTAMP)) FROM daily_trips
), aged AS (
    SELECT table_name, last_record_ts,
        (epoch_us(TIMESTAMPTZ '2024-01-31 02:00:00+00') - epoch_us(last_record_ts)) / 3600000000.0
            AS hours_since_last_record
    FROM latest
)
SELECT table_name, last_record_ts, hours_since_last_record
FROM aged
WHERE hours_since_last_record > 25
ORDER BY hours_since_last_record DESC, table_name
