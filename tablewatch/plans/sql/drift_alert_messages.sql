-- Drift alert messages for every drifted table-day of January 2024.
SELECT checked_date AS alert_date, 'drift' AS kind, table_name,
    CAST(NULL AS VARCHAR) AS column_name,
    'Row count drift detected in `' || table_name || '`: today=' || format('{:,}', row_count)
        || ', 7d avg=' || format('{:,.0f}', avg_7day_row_count) || ', change='
        || format('{:+.1f}', (row_count - avg_7day_row_count) / avg_7day_row_count * 100) || '%'
        AS message
FROM ({{rowcount_drift_history}})
WHERE drift_status = 'DRIFT_DETECTED'
