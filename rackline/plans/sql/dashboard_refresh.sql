-- Chart rows of the five default reports: position, label and measure per report row.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity,
         CAST(unit_price * quantity AS DECIMAL(12,2)) AS amount
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
), recent AS (
  SELECT l.*, r.customer_id
  FROM lines l JOIN receipts r ON r.receipt_id = l.receipt_id
  WHERE COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00') >= TIMESTAMP '2025-01-01 00:00:00'
), spend AS (
  SELECT cu.customer_id, cu.first_name, cu.last_name, SUM(x.amount) AS total_spent
  FROM recent x
  JOIN products p ON p.product_id = x.product_id
  JOIN categories c ON c.category_id = p.category_id
  JOIN brands b ON b.brand_id = p.brand_id
  JOIN customers cu ON cu.customer_id = x.customer_id
  GROUP BY cu.customer_id, cu.first_name, cu.last_name
  ORDER BY total_spent DESC, cu.customer_id LIMIT 10
), revenue AS (
  SELECT p.product_id, p.product_name, SUM(x.amount) AS revenue
  FROM recent x
  JOIN products p ON p.product_id = x.product_id
  JOIN categories c ON c.category_id = p.category_id
  JOIN brands b ON b.brand_id = p.brand_id
  JOIN age_ranges a ON a.age_range_id = p.age_range_id
  GROUP BY p.product_id, p.product_name
  ORDER BY revenue DESC, p.product_id LIMIT 10
), stock AS (
  SELECT p.product_id, i.inventory_id, p.product_name, i.stock
  FROM inventory i
  JOIN products p ON p.product_id = i.product_id
  JOIN categories c ON c.category_id = p.category_id
  JOIN brands b ON b.brand_id = p.brand_id
  JOIN genders g ON g.gender_id = p.gender_id
  JOIN age_ranges a ON a.age_range_id = p.age_range_id
  WHERE p.current_price >= 0
  ORDER BY i.stock DESC, p.product_id, i.inventory_id LIMIT 10
), units AS (
  SELECT cu.customer_id, cu.first_name, cu.last_name, SUM(x.quantity) AS units_bought
  FROM recent x
  JOIN products p ON p.product_id = x.product_id
  JOIN brands b ON b.brand_id = p.brand_id
  JOIN categories c ON c.category_id = p.category_id
  JOIN genders g ON g.gender_id = p.gender_id
  JOIN customers cu ON cu.customer_id = x.customer_id
  GROUP BY cu.customer_id, cu.first_name, cu.last_name
  ORDER BY units_bought DESC, cu.customer_id LIMIT 10
), ups AS (
  SELECT DISTINCT seq, product_id, changed_at, new_price FROM price_updates
), ordered AS (
  SELECT u.seq, u.product_id, u.changed_at, u.new_price,
         COALESCE(LAG(u.new_price) OVER (PARTITION BY u.product_id ORDER BY u.changed_at, u.seq),
                  p.current_price) AS old_price
  FROM ups u JOIN products p ON p.product_id = u.product_id
), newest AS (
  SELECT product_id, CAST(new_price - old_price AS DECIMAL(12,2)) AS price_delta,
         ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY changed_at DESC, seq DESC) AS rn
  FROM ordered WHERE new_price <> old_price
), changes AS (
  SELECT p.product_id, p.product_name, n.price_delta
  FROM newest n
  JOIN products p ON p.product_id = n.product_id
  JOIN categories c ON c.category_id = p.category_id
  JOIN brands b ON b.brand_id = p.brand_id
  JOIN age_ranges a ON a.age_range_id = p.age_range_id
  JOIN genders g ON g.gender_id = p.gender_id
  WHERE n.rn = 1
  ORDER BY n.price_delta DESC, p.product_id LIMIT 20
)
SELECT 'top_customers' AS report,
       CAST(ROW_NUMBER() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS position,
       CASE WHEN last_name IS NULL THEN first_name ELSE first_name || ' ' || last_name END AS label,
       CAST(total_spent AS DECIMAL(22,2)) AS value
FROM spend
UNION ALL
SELECT 'top_products', CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER),
       product_name, CAST(revenue AS DECIMAL(22,2))
FROM revenue
UNION ALL
SELECT 'top_inventory', CAST(ROW_NUMBER() OVER (ORDER BY stock DESC, product_id, inventory_id) AS INTEGER),
       product_name, CAST(stock AS DECIMAL(22,2))
FROM stock
UNION ALL
SELECT 'frequent_customers', CAST(ROW_NUMBER() OVER (ORDER BY units_bought DESC, customer_id) AS INTEGER),
       CASE WHEN last_name IS NULL THEN first_name ELSE first_name || ' ' || last_name END,
       CAST(units_bought AS DECIMAL(22,2))
FROM units
UNION ALL
SELECT 'latest_price_changes', CAST(ROW_NUMBER() OVER (ORDER BY price_delta DESC, product_id) AS INTEGER),
       product_name, CAST(price_delta AS DECIMAL(22,2))
FROM changes
