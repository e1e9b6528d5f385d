-- Rows sharing a first-column, label or inventory product key with another row.
SELECT DISTINCT table_name, column_name, rule, CAST(row_id AS BIGINT) AS row_id FROM (
  SELECT 'brands' AS table_name, 'brand_id' AS column_name, 'unique' AS rule, brand_id AS row_id FROM brands WHERE brand_id IS NOT NULL GROUP BY brand_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'brands', 'brand', 'unique', brand_id FROM brands WHERE brand IN (SELECT brand FROM brands WHERE brand IS NOT NULL GROUP BY brand HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'categories' AS table_name, 'category_id' AS column_name, 'unique' AS rule, category_id AS row_id FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'categories', 'category', 'unique', category_id FROM categories WHERE category IN (SELECT category FROM categories WHERE category IS NOT NULL GROUP BY category HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'genders' AS table_name, 'gender_id' AS column_name, 'unique' AS rule, gender_id AS row_id FROM genders WHERE gender_id IS NOT NULL GROUP BY gender_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'genders', 'gender', 'unique', gender_id FROM genders WHERE gender IN (SELECT gender FROM genders WHERE gender IS NOT NULL GROUP BY gender HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'age_ranges' AS table_name, 'age_range_id' AS column_name, 'unique' AS rule, age_range_id AS row_id FROM age_ranges WHERE age_range_id IS NOT NULL GROUP BY age_range_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'age_ranges', 'age_range', 'unique', age_range_id FROM age_ranges WHERE age_range IN (SELECT age_range FROM age_ranges WHERE age_range IS NOT NULL GROUP BY age_range HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'movement_types' AS table_name, 'movement_type_id' AS column_name, 'unique' AS rule, movement_type_id AS row_id FROM movement_types WHERE movement_type_id IS NOT NULL GROUP BY movement_type_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'movement_types', 'movement_type', 'unique', movement_type_id FROM movement_types WHERE movement_type IN (SELECT movement_type FROM movement_types WHERE movement_type IS NOT NULL GROUP BY movement_type HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'unique' AS rule, customer_id AS row_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'customer_addresses' AS table_name, 'address_id' AS column_name, 'unique' AS rule, address_id AS row_id FROM customer_addresses WHERE address_id IS NOT NULL GROUP BY address_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'products' AS table_name, 'product_id' AS column_name, 'unique' AS rule, product_id AS row_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'inventory' AS table_name, 'inventory_id' AS column_name, 'unique' AS rule, inventory_id AS row_id FROM inventory WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'inventory', 'product_id', 'unique', inventory_id FROM inventory WHERE product_id IN (SELECT product_id FROM inventory WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'price_updates' AS table_name, 'seq' AS column_name, 'unique' AS rule, seq AS row_id FROM price_updates WHERE seq IS NOT NULL GROUP BY seq HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'receipts' AS table_name, 'receipt_id' AS column_name, 'unique' AS rule, receipt_id AS row_id FROM receipts WHERE receipt_id IS NOT NULL GROUP BY receipt_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'receipt_lines' AS table_name, 'line_id' AS column_name, 'unique' AS rule, line_id AS row_id FROM receipt_lines WHERE line_id IS NOT NULL GROUP BY line_id HAVING COUNT(*) > 1
)
