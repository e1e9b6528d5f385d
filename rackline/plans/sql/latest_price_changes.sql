-- Newest price change per product with its labels, top 20 by signed delta.
WITH ups AS (
  SELECT DISTINCT seq, product_id, changed_at, new_price FROM price_updates
), ordered AS (
  SELECT u.seq, u.product_id, u.changed_at, u.new_price,
         COALESCE(LAG(u.new_price) OVER (PARTITION BY u.product_id ORDER BY u.changed_at, u.seq),
                  p.current_price) AS old_price
  FROM ups u JOIN products p ON p.product_id = u.product_id
), history AS (
  SELECT seq, product_id, changed_at, old_price, new_price,
         CAST(new_price - old_price AS DECIMAL(12,2)) AS price_delta
  FROM ordered WHERE new_price <> old_price
), newest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY changed_at DESC, seq DESC) AS rn
  FROM history
)
SELECT p.product_id, p.product_name, c.category, b.brand, a.age_range, g.gender,
       n.old_price, n.new_price, n.price_delta
FROM newest n
JOIN products p ON p.product_id = n.product_id
JOIN categories c ON c.category_id = p.category_id
JOIN brands b ON b.brand_id = p.brand_id
JOIN age_ranges a ON a.age_range_id = p.age_range_id
JOIN genders g ON g.gender_id = p.gender_id
WHERE n.rn = 1
ORDER BY n.price_delta DESC, p.product_id ASC
LIMIT 20
