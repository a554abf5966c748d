-- Longest series of bad verdicts on tables and tests, and when each recovered.
WITH verdicts AS (
    SELECT 'drift' AS kind, table_name AS subject, checked_date AS d, drift_status = 'DRIFT_DETECTED' AS bad
    FROM ({{rowcount_drift_history}})
    UNION ALL
    SELECT 'stale', table_name, CAST(timezone('UTC', checked_at) AS DATE), freshness_status = 'STALE'
    FROM ({{trips_freshness_at_checkpoints}})
    UNION ALL
    SELECT 'test', test_name, run_date, bool_or(status = 'fail')
    FROM ({{test_result_log}})
    WHERE status IN ('pass', 'fail') AND test_name IS NOT NULL
    GROUP BY test_name, run_date
), bad AS (
    SELECT v.*, (SELECT min(g.d) FROM verdicts g WHERE g.kind = v.kind AND g.subject = v.subject AND g.d > v.d AND NOT g.bad)
        AS recovered_date
    FROM verdicts v WHERE bad
)
SELECT kind, subject, min(d) AS first_date, max(d) AS last_date, count(*) AS bad_days, recovered_date
FROM bad
GROUP BY kind, subject, recovered_date
