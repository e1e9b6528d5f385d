-- Top 10 inventory rows by stock among catalog products priced at 0 or more.
SELECT p.product_id, p.product_name, p.current_price, c.category, b.brand, g.gender,
       a.age_range, i.stock
FROM inventory i
JOIN products p ON p.product_id = i.product_id
JOIN categories c ON c.category_id = p.category_id
JOIN brands b ON b.brand_id = p.brand_id
JOIN genders g ON g.gender_id = p.gender_id
JOIN age_ranges a ON a.age_range_id = p.age_range_id
WHERE p.current_price >= 0
ORDER BY i.stock DESC, p.product_id ASC, i.inventory_id ASC
LIMIT 10
