-- Per known customer: receipts with valid lines, first and last sale time
-- (missing times count as 2026-01-01) and spend.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
), per_receipt AS (
  SELECT receipt_id, SUM(CAST(unit_price * quantity AS DECIMAL(12,2))) AS amount
  FROM lines GROUP BY receipt_id
)
SELECT r.customer_id, CAST(COUNT(*) AS BIGINT) AS receipts,
       MIN(COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00')) AS first_sold_at,
       MAX(COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00')) AS last_sold_at,
       CAST(SUM(x.amount) AS DECIMAL(22,2)) AS total_spent
FROM per_receipt x
JOIN receipts r ON r.receipt_id = x.receipt_id
WHERE r.customer_id IN (SELECT customer_id FROM customers)
GROUP BY r.customer_id
