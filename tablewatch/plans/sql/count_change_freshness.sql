-- Freshness of every warehouse table from when its row count last changed,
-- at 2024-01-31 02:00 UTC with a 25-hour limit.
WITH readings AS (
    SELECT table_schema, table_name, observed_at, row_count,
        lag(row_count) OVER w AS prev_count,
        row_number() OVER w AS pos,
        row_number() OVER (PARTITION BY table_schema, table_name
                           ORDER BY observed_at DESC, row_count DESC) AS back
    FROM table_counts
    WHERE row_count IS NOT NULL AND observed_at < TIMESTAMPTZ '2024-01-31 02:00:00+00'
    WINDOW w AS (PARTITION BY table_schema, table_name ORDER BY observed_at, row_count)
), per_table AS (
    SELECT table_schema, table_name,
        max(observed_at) FILTER (WHERE pos = 1 OR row_count <> prev_count) AS last_change_at,
        max(row_count) FILTER (WHERE back = 1) AS last_row_count
    FROM readings GROUP BY ALL
), tables AS (
    SELECT DISTINCT table_schema, table_name FROM table_counts
), joined AS (
    SELECT t.table_schema, t.table_name, p.last_change_at, p.last_row_count,
        (epoch_us(TIMESTAMPTZ '2024-01-31 02:00:00+00') - epoch_us(p.last_change_at)) / 3600000000.0
            AS hours_since_change
    FROM tables t LEFT JOIN per_table p USING (table_schema, table_name)
)
SELECT table_schema || '.' || table_name AS table_name, last_change_at, hours_since_change,
    last_row_count,
    CASE WHEN hours_since_change > 25 THEN 'STALE' ELSE 'FRESH' END AS status
FROM joined
