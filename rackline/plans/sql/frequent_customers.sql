-- Top 10 customers by units bought since 2025-01-01, with their spend.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
), fact AS (
  SELECT r.customer_id, l.quantity, CAST(l.unit_price * l.quantity AS DECIMAL(12,2)) AS amount
  FROM lines l
  JOIN receipts r ON r.receipt_id = l.receipt_id
  JOIN products p ON p.product_id = l.product_id
  JOIN brands b ON b.brand_id = p.brand_id
  JOIN categories c ON c.category_id = p.category_id
  JOIN genders g ON g.gender_id = p.gender_id
  WHERE COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00') >= TIMESTAMP '2025-01-01 00:00:00'
)
SELECT cu.customer_id, cu.first_name, cu.last_name,
       CAST(SUM(f.amount) AS DECIMAL(22,2)) AS total_spent,
       CAST(SUM(f.quantity) AS BIGINT) AS units_bought
FROM fact f JOIN customers cu ON cu.customer_id = f.customer_id
GROUP BY cu.customer_id, cu.first_name, cu.last_name
ORDER BY units_bought DESC, cu.customer_id ASC
LIMIT 10
