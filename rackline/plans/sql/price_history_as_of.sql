-- Every product's list price at 2025-07-01 00:00:00: the new price of its last
-- price change at or before then, else its current price as read.
WITH ups AS (
  SELECT DISTINCT seq, product_id, changed_at, new_price FROM price_updates
), ordered AS (
  SELECT u.seq, u.product_id, u.changed_at, u.new_price,
         COALESCE(LAG(u.new_price) OVER (PARTITION BY u.product_id ORDER BY u.changed_at, u.seq),
                  p.current_price) AS old_price
  FROM ups u JOIN products p ON p.product_id = u.product_id
), history AS (
  SELECT * FROM ordered WHERE new_price <> old_price
), last AS (
  SELECT product_id, ARG_MAX(new_price, (changed_at, seq)) AS new_price, MAX(changed_at) AS changed_at
  FROM history WHERE changed_at <= TIMESTAMP '2025-07-01 00:00:00'
  GROUP BY product_id
)
SELECT p.product_id, p.product_name, COALESCE(l.new_price, p.current_price) AS price,
       l.changed_at AS priced_since
FROM products p LEFT JOIN last l ON l.product_id = p.product_id
