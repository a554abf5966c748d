-- Today's status board: freshness states, today's drift states and the
-- number of loaded test results per status on 2024-01-31.
SELECT 'freshness' AS "check", freshness_status AS status, table_name AS detail
FROM ({{table_freshness}})
UNION ALL
SELECT 'rowcount', drift_status, table_name
FROM ({{rowcount_drift_today}})
UNION ALL
SELECT 'tests', status, CAST(count(*) AS VARCHAR)
FROM ({{test_result_log}})
WHERE run_date = DATE '2024-01-31'
GROUP BY status
