-- Every change in the schema history, newest first.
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
), first_day AS (
    SELECT min(d) AS f FROM snap
), labelled AS (
    SELECT t.table_schema, t.table_name, t.column_name, t.data_type, t.is_nullable,
        t.ordinal_position, t.d AS snapshot_date, t.snapshot_at,
        CASE WHEN t.d = (SELECT f FROM first_day) THEN 'BASELINE'
             WHEN y.column_name IS NULL THEN 'COLUMN_ADDED'
             WHEN t.data_type <> y.data_type THEN 'TYPE_CHANGED'
             WHEN t.is_nullable <> y.is_nullable THEN 'NULLABILITY_CHANGED'
             ELSE 'UNCHANGED' END AS schema_change
    FROM snap t LEFT JOIN snap y
      ON t.table_schema = y.table_schema AND t.table_name = y.table_name
     AND t.column_name = y.column_name AND y.d = t.d - 1
    WHERE t.d <= DATE '2024-01-31'
), removed AS (
    SELECT y.table_schema, y.table_name, y.column_name, y.data_type, y.is_nullable,
        y.ordinal_position, y.d + 1 AS snapshot_date, CAST(NULL AS TIMESTAMPTZ) AS snapshot_at,
        'COLUMN_REMOVED' AS schema_change
    FROM snap y
    WHERE y.d + 1 <= DATE '2024-01-31'
      AND NOT EXISTS (
        SELECT 1 FROM snap t WHERE t.d = y.d + 1 AND t.table_schema = y.table_schema
          AND t.table_name = y.table_name AND t.column_name = y.column_name)
), history AS (
    SELECT * FROM labelled UNION ALL SELECT * FROM removed
)
SELECT table_schema, table_name, column_name, data_type, schema_change, snapshot_date
FROM history
WHERE schema_change NOT IN ('UNCHANGED', 'BASELINE')
ORDER BY snapshot_date DESC, table_schema, table_name, column_name
