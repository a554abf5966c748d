-- Loaded, passed and failed totals per run date of the test-result log.
SELECT run_date, count(*) AS loaded, count(*) FILTER (WHERE status = 'pass') AS passed,
    count(*) FILTER (WHERE status = 'fail') AS failed
FROM ({{test_result_log}})
GROUP BY run_date
