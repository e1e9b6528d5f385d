-- Customers spending at least 1000.00 since 2025-01-01, no row limit.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
)
SELECT cu.customer_id,
       CAST(SUM(CAST(l.unit_price * l.quantity AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_spent
FROM lines l
JOIN receipts r ON r.receipt_id = l.receipt_id
JOIN customers cu ON cu.customer_id = r.customer_id
JOIN products p ON p.product_id = l.product_id
WHERE COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00') >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY cu.customer_id
HAVING SUM(CAST(l.unit_price * l.quantity AS DECIMAL(12,2))) >= 1000.00
