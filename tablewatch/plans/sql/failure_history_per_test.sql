-- Runs, fails, errors and failure totals per test across the log.
SELECT test_name, model_name, column_name, count(*) AS runs,
    count(*) FILTER (WHERE status = 'fail') AS fails,
    count(*) FILTER (WHERE status = 'error') AS errors,
    min(run_at) AS first_run_at, max(run_at) AS last_run_at,
    coalesce(sum(CAST(failures AS BIGINT)), 0) AS failures_total
FROM ({{test_result_log}})
GROUP BY test_name, model_name, column_name
