-- With no filter set: every product whose four label ids exist, with its labels.
SELECT p.product_id, c.category, b.brand, g.gender, a.age_range
FROM products p
JOIN categories c ON c.category_id = p.category_id
JOIN brands b ON b.brand_id = p.brand_id
JOIN genders g ON g.gender_id = p.gender_id
JOIN age_ranges a ON a.age_range_id = p.age_range_id
