-- The volume history judged under other windows and thresholds: how many
-- counts, tables and tables of one day would have drifted.
WITH counts AS (
    SELECT table_name, checked_date AS d, row_count FROM ({{rowcount_drift_history}})
), settings AS (
    SELECT days, pct FROM (VALUES (3), (7), (14), (28)) w(days), (VALUES (5), (10), (20), (30), (50)) t(pct)
), scored AS (
    SELECT s.days, s.pct, c.table_name, c.d, c.row_count AS n, count(h.row_count) AS k, sum(h.row_count) AS total
    FROM settings s CROSS JOIN counts c
    LEFT JOIN counts h ON h.table_name = c.table_name AND h.d BETWEEN c.d - s.days AND c.d - 1
    GROUP BY ALL
), judged AS (
    SELECT *, k > 0 AND total > 0 AND abs(n * k - total) * 100 > pct * total AS drifted FROM scored
), busy AS (
    SELECT days, pct, max(n) AS busiest
    FROM (SELECT days, pct, d, count(*) FILTER (drifted) AS n FROM judged GROUP BY ALL) GROUP BY ALL
)
SELECT s.days, s.pct AS threshold_pct, count(*) FILTER (k = 0) AS baseline,
    count(*) FILTER (k > 0 AND NOT drifted) AS normal, count(*) FILTER (drifted) AS drifted,
    count(DISTINCT table_name) FILTER (drifted) AS drifted_tables, coalesce(any_value(busiest), 0) AS busiest_day
FROM settings s LEFT JOIN judged j USING (days, pct) LEFT JOIN busy USING (days, pct)
GROUP BY s.days, s.pct
