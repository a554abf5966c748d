-- First volume run on 2024-01-31: today's counts, all BASELINE.
WITH ranked AS (
    SELECT table_schema, table_name, row_count,
        row_number() OVER (
            PARTITION BY table_schema, table_name
            ORDER BY observed_at DESC, row_count DESC) AS rn
    FROM table_counts
    WHERE row_count IS NOT NULL
      AND observed_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00'
      AND observed_at < TIMESTAMPTZ '2024-01-31 02:00:00+00'
)
SELECT table_schema || '.' || table_name AS table_name, DATE '2024-01-31' AS checked_date,
    TIMESTAMPTZ '2024-01-31 02:00:00+00' AS checked_at, row_count,
    CAST(NULL AS DOUBLE) AS avg_7day_row_count, 'BASELINE' AS drift_status
FROM ranked WHERE rn = 1
