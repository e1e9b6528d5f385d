-- Inventory rows of catalog products, with labels and stock as read.
SELECT i.inventory_id, p.product_id, p.product_name, p.current_price,
       b.brand, c.category, g.gender, a.age_range, i.stock
FROM inventory i
JOIN products p ON p.product_id = i.product_id
JOIN categories c ON c.category_id = p.category_id
JOIN brands b ON b.brand_id = p.brand_id
JOIN genders g ON g.gender_id = p.gender_id
JOIN age_ranges a ON a.age_range_id = p.age_range_id
