-- Top 3 products by revenue since 2025-01-01 within each category.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
), sold AS (
  SELECT p.product_id, p.product_name, c.category,
         CAST(SUM(l.quantity) AS BIGINT) AS units_sold,
         CAST(SUM(CAST(l.unit_price * l.quantity AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS revenue
  FROM lines l
  JOIN receipts r ON r.receipt_id = l.receipt_id
  JOIN products p ON p.product_id = l.product_id
  JOIN categories c ON c.category_id = p.category_id
  WHERE COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00') >= TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY p.product_id, p.product_name, c.category
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS rank
  FROM sold
)
SELECT category, rank, product_id, product_name, units_sold, revenue FROM ranked WHERE rank <= 3
