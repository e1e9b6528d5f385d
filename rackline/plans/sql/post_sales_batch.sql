-- Violations of an all-or-nothing posting of every distinct line against opening stock:
-- the first failing reason per line, and products whose clean lines exceed their stock.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity FROM receipt_lines
), opening AS (
  SELECT product_id, ARG_MAX(stock, inventory_id) AS stock FROM inventory GROUP BY product_id
), judged AS (
  SELECT l.line_id, l.product_id, l.quantity, o.stock,
         CASE WHEN NOT (l.quantity > 0 AND l.unit_price > 0 AND r.receipt_id IS NOT NULL
                        AND p.product_id IS NOT NULL) THEN 'invalid'
              WHEN o.stock IS NULL THEN 'no_inventory'
              WHEN o.stock = 0 THEN 'zero_stock'
              WHEN o.stock <= l.quantity THEN 'insufficient' END AS reason
  FROM lines l
  LEFT JOIN (SELECT DISTINCT receipt_id FROM receipts) r ON r.receipt_id = l.receipt_id
  LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id = l.product_id
  LEFT JOIN opening o ON o.product_id = l.product_id
)
SELECT line_id, product_id, reason FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT CAST(NULL AS BIGINT), product_id, 'oversold'
FROM judged WHERE reason IS NULL
GROUP BY product_id HAVING SUM(quantity) > ANY_VALUE(stock)
