-- The status boards of 2024-01-30 as of midnight and of 2024-01-31 as of
-- 02:00 UTC, each from the rows that had arrived by then.
SELECT DATE '2024-01-31' AS board_date, "check", status, detail
FROM (
    WITH trips AS (SELECT * FROM main.trips WHERE loaded_at < TIMESTAMPTZ '2024-01-31 02:00:00+00'),
    daily_trips AS (SELECT * FROM main.daily_trips WHERE refreshed_at < TIMESTAMPTZ '2024-01-31 02:00:00+00'),
    run_artifacts AS (SELECT * FROM main.run_artifacts WHERE received_at < TIMESTAMPTZ '2024-01-31 02:00:00+00')
    SELECT * FROM ({{status_board}})
)
UNION ALL
SELECT DATE '2024-01-30', 'freshness',
    CASE WHEN epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(latest) > 25 * 3600000000
         THEN 'STALE' ELSE 'FRESH' END, name
FROM (
    SELECT 'trips' AS name, max(pickup_ts) AS latest
    FROM trips WHERE loaded_at < TIMESTAMPTZ '2024-01-31 00:00:00+00'
    UNION ALL
    SELECT 'daily_trips', timezone('UTC', CAST(max(trip_date) AS TIMESTAMP))
    FROM daily_trips WHERE refreshed_at < TIMESTAMPTZ '2024-01-31 00:00:00+00'
)
UNION ALL
SELECT DATE '2024-01-30', 'rowcount', drift_status, table_name
FROM ({{rowcount_drift_history}}) WHERE checked_date = DATE '2024-01-30'
UNION ALL
SELECT DATE '2024-01-30', 'tests', status, CAST(count(*) AS VARCHAR)
FROM (
    WITH run_artifacts AS (SELECT * FROM main.run_artifacts WHERE received_at < TIMESTAMPTZ '2024-01-31 00:00:00+00')
    SELECT * FROM ({{test_result_log}})
)
WHERE run_date = DATE '2024-01-30'
GROUP BY status
