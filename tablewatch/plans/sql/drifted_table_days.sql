-- Drifted table-days of the January 2024 volume history with their signed
-- percent change, newest first.
WITH ranked AS (
    SELECT table_schema, table_name, observed_at, row_count,
        CAST(timezone('UTC', observed_at) AS DATE) AS d,
        row_number() OVER (
            PARTITION BY table_schema, table_name, CAST(timezone('UTC', observed_at) AS DATE)
            ORDER BY observed_at DESC, row_count DESC) AS rn
    FROM table_counts
    WHERE row_count IS NOT NULL AND observed_at < TIMESTAMPTZ '2024-01-31 02:00:00+00'
), counts AS (
    SELECT table_schema, table_name, d, row_count FROM ranked WHERE rn = 1
), scored AS (
    SELECT c.table_schema, c.table_name, c.d, c.row_count,
        count(h.row_count) AS k, sum(h.row_count) AS s
    FROM counts c
    LEFT JOIN counts h
        ON h.table_schema = c.table_schema AND h.table_name = c.table_name
        AND h.d BETWEEN c.d - 7 AND c.d - 1
    WHERE c.d BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
    GROUP BY ALL
)
SELECT table_schema || '.' || table_name AS table_name, d AS checked_date, row_count,
    s / k AS avg_7day_row_count,
    round((row_count - s / k) / (s / k) * 100, 1) AS pct_change
FROM scored
WHERE k > 0 AND s > 0 AND abs(row_count * k - s) * 5 > s
ORDER BY checked_date DESC, table_name
