-- Each distinct line judged alone against the opening stock snapshot.
WITH lines AS (SELECT DISTINCT line_id, product_id, quantity FROM receipt_lines),
opening AS (
  SELECT product_id, ARG_MAX(stock, inventory_id) AS stock FROM inventory GROUP BY product_id
)
SELECT l.line_id, l.product_id, l.quantity, o.stock,
       CASE WHEN o.stock IS NULL THEN 'no_inventory'
            WHEN o.stock = 0 THEN 'zero_stock'
            WHEN o.stock <= l.quantity THEN 'insufficient'
            ELSE 'ok' END AS status
FROM lines l LEFT JOIN opening o ON o.product_id = l.product_id
