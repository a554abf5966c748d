-- Schema-change alert messages for every day of the schema history.
SELECT snapshot_date AS alert_date, 'schema' AS kind, table_name, column_name,
    'Schema change in `' || table_schema || '.' || table_name || '`: column `' || column_name
        || '` — ' || schema_change AS message
FROM ({{schema_history}})
WHERE schema_change NOT IN ('UNCHANGED', 'BASELINE')
