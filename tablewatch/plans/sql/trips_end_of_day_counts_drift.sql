-- Whole-table row count of trips at each day's end by load time, with the
-- seven-day drift status; the last day counts to 2024-01-31 02:00 UTC.
WITH days AS (
    SELECT DATE '2024-01-01' + CAST(i AS INTEGER) AS d FROM range(31) t(i)
), counts AS (
    SELECT d, (SELECT count(*) FROM trips WHERE loaded_at < least(
        timezone('UTC', CAST(d + 1 AS TIMESTAMP)), TIMESTAMPTZ '2024-01-31 02:00:00+00')) AS row_count
    FROM days
), present AS (
    SELECT * FROM counts WHERE row_count > 0
), scored AS (
    SELECT c.d, c.row_count, count(h.row_count) AS k, sum(h.row_count) AS s
    FROM present c LEFT JOIN present h ON h.d BETWEEN c.d - 7 AND c.d - 1
    GROUP BY ALL
)
SELECT 'trips' AS table_name, d AS checked_date, row_count,
    CASE WHEN k = 0 THEN NULL ELSE s / k END AS avg_7day_row_count,
    CASE WHEN k = 0 THEN 'BASELINE'
         WHEN s > 0 AND abs(row_count * k - s) * 5 > s THEN 'DRIFT_DETECTED'
         ELSE 'NORMAL' END AS drift_status
FROM scored
