-- Trips rows landed per UTC load day against the previous seven days.
WITH arrivals AS (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS d, count(*) AS n FROM trips GROUP BY 1
), scored AS (
    SELECT c.d, c.n, count(h.n) AS k, sum(h.n) AS s
    FROM arrivals c LEFT JOIN arrivals h ON h.d BETWEEN c.d - 7 AND c.d - 1
    GROUP BY ALL
)
SELECT d AS load_date, n AS arrivals,
    CASE WHEN k = 0 THEN NULL ELSE s / k END AS avg_7day_arrivals,
    CASE WHEN k = 0 THEN 'BASELINE'
         WHEN s > 0 AND abs(n * k - s) * 5 > s THEN 'DRIFT_DETECTED'
         ELSE 'NORMAL' END AS drift_status
FROM scored
