-- Chart rows of the default top-customers report: position, "first last", spend.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
), fact AS (
  SELECT r.customer_id, CAST(l.unit_price * l.quantity AS DECIMAL(12,2)) AS amount
  FROM lines l
  JOIN receipts r ON r.receipt_id = l.receipt_id
  JOIN products p ON p.product_id = l.product_id
  JOIN categories c ON c.category_id = p.category_id
  JOIN brands b ON b.brand_id = p.brand_id
  WHERE COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00') >= TIMESTAMP '2025-01-01 00:00:00'
), report AS (
  SELECT cu.customer_id, cu.first_name, cu.last_name, SUM(f.amount) AS total_spent
  FROM fact f JOIN customers cu ON cu.customer_id = f.customer_id
  GROUP BY cu.customer_id, cu.first_name, cu.last_name
  ORDER BY total_spent DESC, cu.customer_id ASC
  LIMIT 10
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spent DESC, customer_id ASC) AS INTEGER) AS position,
       CASE WHEN last_name IS NULL THEN first_name ELSE first_name || ' ' || last_name END AS label,
       CAST(total_spent AS DECIMAL(22,2)) AS value
FROM report
ORDER BY position
