-- Columns in the 2024-01-30 snapshot that are gone on 2024-01-31.
WITH exports AS (
    SELECT *, CAST(timezone('UTC', snapshot_at) AS DATE) AS d FROM column_catalog
    WHERE snapshot_at <= TIMESTAMPTZ '2024-01-31 02:00:00+00'
), latest AS (
    SELECT table_schema, table_name, d, max(snapshot_at) AS latest_at FROM exports GROUP BY ALL
), snap AS (
    SELECT DISTINCT e.table_schema, e.table_name, e.column_name, e.data_type, e.is_nullable,
        e.ordinal_position, e.d, e.snapshot_at
    FROM exports e JOIN latest l
      ON e.table_schema = l.table_schema AND e.table_name = l.table_name
     AND e.d = l.d AND e.snapshot_at = l.latest_at
)
SELECT y.table_schema, y.table_name, y.column_name, y.data_type, y.is_nullable,
    y.ordinal_position, DATE '2024-01-31' AS snapshot_date,
    TIMESTAMPTZ '2024-01-31 02:00:00+00' AS snapshot_at, 'COLUMN_REMOVED' AS schema_change
FROM snap y
WHERE y.d = DATE '2024-01-30'
  AND NOT EXISTS (
    SELECT 1 FROM snap t
    WHERE t.d = DATE '2024-01-31' AND t.table_schema = y.table_schema
      AND t.table_name = y.table_name AND t.column_name = y.column_name)
