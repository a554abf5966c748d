-- Whole-table row counts of the checked tables, dated 2024-01-31.
SELECT 'trips' AS table_name, DATE '2024-01-31' AS checked_date,
       TIMESTAMPTZ '2024-01-31 02:00:00+00' AS checked_at, count(*) AS row_count FROM trips
UNION ALL
SELECT 'daily_trips', DATE '2024-01-31', TIMESTAMPTZ '2024-01-31 02:00:00+00', count(*) FROM daily_trips
UNION ALL
SELECT 'zones', DATE '2024-01-31', TIMESTAMPTZ '2024-01-31 02:00:00+00', count(*) FROM zones
