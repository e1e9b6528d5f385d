-- Products whose valid requested units exceed their opening stock.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
), opening AS (
  SELECT product_id, ARG_MAX(stock, inventory_id) AS stock FROM inventory GROUP BY product_id
)
SELECT l.product_id, ANY_VALUE(o.stock) AS opening_stock,
       CAST(SUM(l.quantity) AS BIGINT) AS units_requested,
       CAST(COUNT(*) AS BIGINT) AS lines, MAX(l.quantity) AS max_quantity
FROM lines l
JOIN receipts r ON r.receipt_id = l.receipt_id
JOIN products p ON p.product_id = l.product_id
JOIN opening o ON o.product_id = l.product_id
GROUP BY l.product_id
HAVING SUM(l.quantity) > ANY_VALUE(o.stock)
