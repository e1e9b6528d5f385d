-- Values failing the price, stock and quantity checks; nulls pass.
SELECT DISTINCT table_name, column_name, rule, CAST(row_id AS BIGINT) AS row_id FROM (
  SELECT 'products' AS table_name, 'current_price' AS column_name, 'check' AS rule, product_id AS row_id FROM products WHERE NOT (current_price >= 0)
  UNION ALL
  SELECT 'price_updates' AS table_name, 'new_price' AS column_name, 'check' AS rule, seq AS row_id FROM price_updates WHERE NOT (new_price >= 0)
  UNION ALL
  SELECT 'inventory' AS table_name, 'stock' AS column_name, 'check' AS rule, inventory_id AS row_id FROM inventory WHERE NOT (stock >= 0)
  UNION ALL
  SELECT 'receipt_lines' AS table_name, 'unit_price' AS column_name, 'check' AS rule, line_id AS row_id FROM receipt_lines WHERE NOT (unit_price > 0)
  UNION ALL
  SELECT 'receipt_lines' AS table_name, 'quantity' AS column_name, 'check' AS rule, line_id AS row_id FROM receipt_lines WHERE NOT (quantity > 0)
)
