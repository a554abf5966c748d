-- Custom test: daily rollup rows without positive revenue.
SELECT DATE '2024-01-31' AS run_date, 'revenue_positive' AS test_name, 'custom' AS test_type,
    'daily_trips' AS model_name, CAST(NULL AS VARCHAR) AS column_name,
    CAST(count(*) AS INTEGER) AS failures,
    CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM daily_trips WHERE total_revenue <= 0
