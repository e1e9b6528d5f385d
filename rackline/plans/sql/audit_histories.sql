-- Stored price and stock changes that break a rule, one row per column and rule.
WITH p AS (
  SELECT *, LAG(new_price) OVER w AS before, LEAD(price_change_id) OVER w AS next_id
  FROM past_price_changes WINDOW w AS (PARTITION BY product_id ORDER BY changed_at, price_change_id)
), s AS (
  SELECT *, LAG(new_stock) OVER w AS before, LEAD(stock_change_id) OVER w AS next_id
  FROM past_stock_changes WINDOW w AS (PARTITION BY product_id ORDER BY changed_at, stock_change_id)
), held AS (SELECT product_id, ARG_MAX(stock, inventory_id) AS stock FROM inventory GROUP BY product_id),
price AS (
  SELECT 'product_id' AS c, 'foreign_key' AS r, price_change_id AS id FROM p WHERE product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'old_price', 'money_range', price_change_id FROM p WHERE ABS(old_price) > 9999.99
  UNION ALL SELECT 'new_price', 'money_range', price_change_id FROM p WHERE ABS(new_price) > 9999.99
  UNION ALL SELECT 'price_delta', 'money_range', price_change_id FROM p WHERE ABS(price_delta) > 9999.99
  UNION ALL SELECT 'price_delta', 'delta', price_change_id FROM p WHERE price_delta <> new_price - old_price
  UNION ALL SELECT 'old_price', 'chain', price_change_id FROM p WHERE old_price <> before
  UNION ALL SELECT 'new_price', 'final', price_change_id FROM p JOIN products USING (product_id)
    WHERE next_id IS NULL AND new_price <> current_price
), stock AS (
  SELECT 'product_id' AS c, 'foreign_key' AS r, stock_change_id AS id FROM s WHERE product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'movement_type_id', 'foreign_key', stock_change_id FROM s
    WHERE movement_type_id NOT IN (SELECT movement_type_id FROM movement_types)
  UNION ALL SELECT 'stock_delta', 'delta', stock_change_id FROM s WHERE stock_delta <> old_stock - new_stock
  UNION ALL SELECT 'old_stock', 'chain', stock_change_id FROM s WHERE old_stock <> before
  UNION ALL SELECT 'new_stock', 'final', stock_change_id FROM s JOIN held USING (product_id)
    WHERE next_id IS NULL AND new_stock <> held.stock
)
SELECT 'past_price_changes' AS table_name, c AS column_name, r AS rule, id AS row_id FROM price
UNION ALL SELECT 'past_stock_changes', c, r, id FROM stock
