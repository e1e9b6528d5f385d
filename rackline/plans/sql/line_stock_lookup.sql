-- Opening stock (inventory row with the greatest id) of each distinct line's product.
WITH lines AS (SELECT DISTINCT line_id, product_id, quantity FROM receipt_lines),
opening AS (
  SELECT product_id, ARG_MAX(stock, inventory_id) AS stock FROM inventory GROUP BY product_id
)
SELECT l.line_id, l.product_id, l.quantity, o.stock
FROM lines l LEFT JOIN opening o ON o.product_id = l.product_id
