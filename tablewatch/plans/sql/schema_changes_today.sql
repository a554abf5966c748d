-- Today's (2024-01-31) columns labelled against yesterday's snapshot,
-- plus yesterday's columns removed today.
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
), today AS (
    SELECT * FROM snap WHERE d = DATE '2024-01-31'
), yesterday AS (
    SELECT * FROM snap WHERE d = DATE '2024-01-30'
)
SELECT t.table_schema, t.table_name, t.column_name, t.data_type, t.is_nullable,
    t.ordinal_position, DATE '2024-01-31' AS snapshot_date,
    TIMESTAMPTZ '2024-01-31 02:00:00+00' AS snapshot_at,
    CASE WHEN y.column_name IS NULL THEN 'COLUMN_ADDED'
         WHEN t.data_type <> y.data_type THEN 'TYPE_CHANGED'
         WHEN t.is_nullable <> y.is_nullable THEN 'NULLABILITY_CHANGED'
         ELSE 'UNCHANGED' END AS schema_change
FROM today t LEFT JOIN yesterday y
  ON t.table_schema = y.table_schema AND t.table_name = y.table_name
 AND t.column_name = y.column_name
UNION ALL
SELECT y.table_schema, y.table_name, y.column_name, y.data_type, y.is_nullable,
    y.ordinal_position, DATE '2024-01-31', TIMESTAMPTZ '2024-01-31 02:00:00+00', 'COLUMN_REMOVED'
FROM yesterday y
WHERE NOT EXISTS (
    SELECT 1 FROM today t WHERE t.table_schema = y.table_schema
      AND t.table_name = y.table_name AND t.column_name = y.column_name)
