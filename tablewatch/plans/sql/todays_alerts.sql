-- Today's (2024-01-31) alerts: drifted tables, stale tables and schema
-- changes, each with its message text.
SELECT DATE '2024-01-31' AS alert_date, 'drift' AS kind, table_name,
    CAST(NULL AS VARCHAR) AS column_name,
    'Row count drift detected in `' || table_name || '`: today=' || format('{:,}', row_count)
        || ', 7d avg=' || format('{:,.0f}', avg_7day_row_count) || ', change='
        || format('{:+.1f}', (row_count - avg_7day_row_count) / avg_7day_row_count * 100) || '%'
        AS message
FROM ({{rowcount_drift_today}})
WHERE drift_status = 'DRIFT_DETECTED'
UNION ALL
SELECT DATE '2024-01-31', 'stale', table_name, NULL,
    'Stale table detected: `' || table_name || '` — last record '
        || format('{:.1f}', hours_since_last_record) || ' hours ago (threshold: 25h)'
FROM ({{table_freshness}})
WHERE freshness_status = 'STALE'
UNION ALL
SELECT DATE '2024-01-31', 'schema', table_name, column_name,
    'Schema change in `' || table_schema || '.' || table_name || '`: column `' || column_name
        || '` — ' || schema_change
FROM ({{schema_changes_today}})
WHERE schema_change NOT IN ('UNCHANGED', 'BASELINE')
