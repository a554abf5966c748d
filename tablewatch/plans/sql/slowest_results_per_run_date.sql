-- Results ranked by execution time within each run date, top ten with ties.
SELECT run_date, test_name, model_name, execution_time, CAST(rnk AS INTEGER) AS rank
FROM (
    SELECT *, rank() OVER (PARTITION BY run_date ORDER BY execution_time DESC) AS rnk
    FROM ({{test_result_log}})
)
WHERE rnk <= 10
