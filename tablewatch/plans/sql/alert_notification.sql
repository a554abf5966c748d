-- Today's alerts folded into one notification text, or the all-clear text.
WITH alerts AS (
    SELECT * FROM ({{todays_alerts}})
)
SELECT count(*) AS alert_count, count(*) > 0 AS is_error,
    CASE WHEN count(*) = 0
         THEN ':large_green_circle: *Warehouse Health*' || chr(10)
              || 'All observability checks passed for 2024-01-31.'
         ELSE ':red_circle: *Warehouse Health*' || chr(10) || '*' || count(*)
              || ' issue(s) detected on 2024-01-31:*'
              || string_agg(chr(10) || '• ' || message, '' ORDER BY
                    CASE kind WHEN 'drift' THEN 0 WHEN 'stale' THEN 1 ELSE 2 END,
                    table_name NULLS FIRST, column_name NULLS FIRST)
    END AS text
FROM alerts
