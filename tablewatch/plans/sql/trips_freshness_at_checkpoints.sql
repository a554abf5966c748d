-- Freshness of trips at 02:00 UTC on each day from 2024-01-02 to 2024-01-31,
-- from the rows loaded by then.
WITH checkpoints AS (
    SELECT TIMESTAMPTZ '2024-01-02 02:00:00+00' + i * INTERVAL 1 DAY AS c FROM range(30) t(i)
), seen AS (
    SELECT c, (SELECT max(pickup_ts) FROM trips WHERE loaded_at <= c) AS last_record_ts
    FROM checkpoints
)
SELECT 'trips' AS table_name, c AS checked_at, last_record_ts,
    (epoch_us(c) - epoch_us(last_record_ts)) / 3600000000.0 AS hours_since_last_record,
    CASE WHEN (epoch_us(c) - epoch_us(last_record_ts)) / 3600000000.0 > 25
         THEN 'STALE' ELSE 'FRESH' END AS freshness_status
FROM seen
