-- All-time spend per customer over lines of known receipts and customers.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
)
SELECT cu.customer_id, cu.first_name, cu.last_name,
       CAST(SUM(CAST(l.unit_price * l.quantity AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_spent
FROM lines l
JOIN receipts r ON r.receipt_id = l.receipt_id
JOIN customers cu ON cu.customer_id = r.customer_id
GROUP BY cu.customer_id, cu.first_name, cu.last_name
