-- Results per status on run date 2024-01-31.
SELECT status, count(*) AS n
FROM ({{test_result_log}})
WHERE run_date = DATE '2024-01-31'
GROUP BY status
