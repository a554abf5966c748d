-- Payment types outside the accepted list, with their row counts.
SELECT payment_type, count(*) AS rows
FROM trips
WHERE payment_type IS NOT NULL
  AND payment_type NOT IN ('card', 'cash', 'no_charge', 'dispute', 'unknown')
GROUP BY payment_type
