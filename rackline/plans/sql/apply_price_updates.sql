-- Products with each list price replaced by its last update's price.
WITH ups AS (
  SELECT DISTINCT seq, product_id, changed_at, new_price FROM price_updates
), last AS (
  SELECT product_id, ARG_MAX(new_price, (changed_at, seq)) AS last_price
  FROM ups GROUP BY product_id
)
SELECT p.product_id, p.product_name, p.description,
       COALESCE(l.last_price, p.current_price) AS current_price,
       p.brand_id, p.category_id, p.age_range_id, p.gender_id
FROM products p LEFT JOIN last l ON l.product_id = p.product_id
