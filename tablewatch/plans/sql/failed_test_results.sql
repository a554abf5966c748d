-- Failed results of the test-result log, newest run first.
SELECT test_name, model_name, column_name, failures, run_at
FROM ({{test_result_log}})
WHERE status = 'fail'
ORDER BY run_at DESC, test_name
