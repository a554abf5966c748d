-- Stale-table alert messages for trips at each day's 02:00 UTC check.
SELECT CAST(timezone('UTC', checked_at) AS DATE) AS alert_date, 'stale' AS kind, table_name,
    CAST(NULL AS VARCHAR) AS column_name,
    'Stale table detected: `' || table_name || '` — last record '
        || format('{:.1f}', hours_since_last_record) || ' hours ago (threshold: 25h)' AS message
FROM ({{trips_freshness_at_checkpoints}})
WHERE freshness_status = 'STALE'
