-- Chart rows of the default top-products report: position, product name, revenue.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
), fact AS (
  SELECT p.product_id, p.product_name, CAST(l.unit_price * l.quantity AS DECIMAL(12,2)) AS amount
  FROM lines l
  JOIN receipts r ON r.receipt_id = l.receipt_id
  JOIN products p ON p.product_id = l.product_id
  JOIN categories c ON c.category_id = p.category_id
  JOIN brands b ON b.brand_id = p.brand_id
  JOIN age_ranges a ON a.age_range_id = p.age_range_id
  WHERE COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00') >= TIMESTAMP '2025-01-01 00:00:00'
), report AS (
  SELECT product_id, product_name, SUM(amount) AS revenue
  FROM fact GROUP BY product_id, product_name
  ORDER BY revenue DESC, product_id ASC
  LIMIT 10
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS position,
       product_name AS label, CAST(revenue AS DECIMAL(22,2)) AS value
FROM report
ORDER BY position
