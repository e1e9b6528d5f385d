-- Every not-null, unique, reference, check and type-limit violation.
SELECT DISTINCT table_name, column_name, rule, CAST(row_id AS BIGINT) AS row_id FROM (
  SELECT 'brands' AS table_name, 'brand_id' AS column_name, 'not_null' AS rule, brand_id AS row_id FROM brands WHERE brand_id IS NULL
  UNION ALL
  SELECT 'brands' AS table_name, 'brand' AS column_name, 'not_null' AS rule, brand_id AS row_id FROM brands WHERE brand IS NULL
  UNION ALL
  SELECT 'categories' AS table_name, 'category_id' AS column_name, 'not_null' AS rule, category_id AS row_id FROM categories WHERE category_id IS NULL
  UNION ALL
  SELECT 'categories' AS table_name, 'category' AS column_name, 'not_null' AS rule, category_id AS row_id FROM categories WHERE category IS NULL
  UNION ALL
  SELECT 'genders' AS table_name, 'gender_id' AS column_name, 'not_null' AS rule, gender_id AS row_id FROM genders WHERE gender_id IS NULL
  UNION ALL
  SELECT 'genders' AS table_name, 'gender' AS column_name, 'not_null' AS rule, gender_id AS row_id FROM genders WHERE gender IS NULL
  UNION ALL
  SELECT 'age_ranges' AS table_name, 'age_range_id' AS column_name, 'not_null' AS rule, age_range_id AS row_id FROM age_ranges WHERE age_range_id IS NULL
  UNION ALL
  SELECT 'age_ranges' AS table_name, 'age_range' AS column_name, 'not_null' AS rule, age_range_id AS row_id FROM age_ranges WHERE age_range IS NULL
  UNION ALL
  SELECT 'movement_types' AS table_name, 'movement_type_id' AS column_name, 'not_null' AS rule, movement_type_id AS row_id FROM movement_types WHERE movement_type_id IS NULL
  UNION ALL
  SELECT 'movement_types' AS table_name, 'movement_type' AS column_name, 'not_null' AS rule, movement_type_id AS row_id FROM movement_types WHERE movement_type IS NULL
  UNION ALL
  SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, customer_id AS row_id FROM customers WHERE customer_id IS NULL
  UNION ALL
  SELECT 'customers' AS table_name, 'first_name' AS column_name, 'not_null' AS rule, customer_id AS row_id FROM customers WHERE first_name IS NULL
  UNION ALL
  SELECT 'customers' AS table_name, 'last_name' AS column_name, 'not_null' AS rule, customer_id AS row_id FROM customers WHERE last_name IS NULL
  UNION ALL
  SELECT 'customer_addresses' AS table_name, 'address_id' AS column_name, 'not_null' AS rule, address_id AS row_id FROM customer_addresses WHERE address_id IS NULL
  UNION ALL
  SELECT 'customer_addresses' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, address_id AS row_id FROM customer_addresses WHERE customer_id IS NULL
  UNION ALL
  SELECT 'customer_addresses' AS table_name, 'address' AS column_name, 'not_null' AS rule, address_id AS row_id FROM customer_addresses WHERE address IS NULL
  UNION ALL
  SELECT 'products' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, product_id AS row_id FROM products WHERE product_id IS NULL
  UNION ALL
  SELECT 'products' AS table_name, 'product_name' AS column_name, 'not_null' AS rule, product_id AS row_id FROM products WHERE product_name IS NULL
  UNION ALL
  SELECT 'products' AS table_name, 'description' AS column_name, 'not_null' AS rule, product_id AS row_id FROM products WHERE description IS NULL
  UNION ALL
  SELECT 'products' AS table_name, 'current_price' AS column_name, 'not_null' AS rule, product_id AS row_id FROM products WHERE current_price IS NULL
  UNION ALL
  SELECT 'products' AS table_name, 'brand_id' AS column_name, 'not_null' AS rule, product_id AS row_id FROM products WHERE brand_id IS NULL
  UNION ALL
  SELECT 'products' AS table_name, 'category_id' AS column_name, 'not_null' AS rule, product_id AS row_id FROM products WHERE category_id IS NULL
  UNION ALL
  SELECT 'products' AS table_name, 'age_range_id' AS column_name, 'not_null' AS rule, product_id AS row_id FROM products WHERE age_range_id IS NULL
  UNION ALL
  SELECT 'products' AS table_name, 'gender_id' AS column_name, 'not_null' AS rule, product_id AS row_id FROM products WHERE gender_id IS NULL
  UNION ALL
  SELECT 'inventory' AS table_name, 'inventory_id' AS column_name, 'not_null' AS rule, inventory_id AS row_id FROM inventory WHERE inventory_id IS NULL
  UNION ALL
  SELECT 'inventory' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, inventory_id AS row_id FROM inventory WHERE product_id IS NULL
  UNION ALL
  SELECT 'inventory' AS table_name, 'stock' AS column_name, 'not_null' AS rule, inventory_id AS row_id FROM inventory WHERE stock IS NULL
  UNION ALL
  SELECT 'price_updates' AS table_name, 'seq' AS column_name, 'not_null' AS rule, seq AS row_id FROM price_updates WHERE seq IS NULL
  UNION ALL
  SELECT 'price_updates' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, seq AS row_id FROM price_updates WHERE product_id IS NULL
  UNION ALL
  SELECT 'price_updates' AS table_name, 'changed_at' AS column_name, 'not_null' AS rule, seq AS row_id FROM price_updates WHERE changed_at IS NULL
  UNION ALL
  SELECT 'price_updates' AS table_name, 'new_price' AS column_name, 'not_null' AS rule, seq AS row_id FROM price_updates WHERE new_price IS NULL
  UNION ALL
  SELECT 'receipts' AS table_name, 'receipt_id' AS column_name, 'not_null' AS rule, receipt_id AS row_id FROM receipts WHERE receipt_id IS NULL
  UNION ALL
  SELECT 'receipts' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, receipt_id AS row_id FROM receipts WHERE customer_id IS NULL
  UNION ALL
  SELECT 'receipt_lines' AS table_name, 'line_id' AS column_name, 'not_null' AS rule, line_id AS row_id FROM receipt_lines WHERE line_id IS NULL
  UNION ALL
  SELECT 'receipt_lines' AS table_name, 'receipt_id' AS column_name, 'not_null' AS rule, line_id AS row_id FROM receipt_lines WHERE receipt_id IS NULL
  UNION ALL
  SELECT 'receipt_lines' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, line_id AS row_id FROM receipt_lines WHERE product_id IS NULL
  UNION ALL
  SELECT 'receipt_lines' AS table_name, 'unit_price' AS column_name, 'not_null' AS rule, line_id AS row_id FROM receipt_lines WHERE unit_price IS NULL
  UNION ALL
  SELECT 'receipt_lines' AS table_name, 'quantity' AS column_name, 'not_null' AS rule, line_id AS row_id FROM receipt_lines WHERE quantity IS NULL
  UNION ALL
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
  UNION ALL
  SELECT 'products' AS table_name, 'brand_id' AS column_name, 'foreign_key' AS rule, product_id AS row_id FROM products x WHERE x.brand_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brands y WHERE y.brand_id = x.brand_id)
  UNION ALL
  SELECT 'products' AS table_name, 'category_id' AS column_name, 'foreign_key' AS rule, product_id AS row_id FROM products x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories y WHERE y.category_id = x.category_id)
  UNION ALL
  SELECT 'products' AS table_name, 'gender_id' AS column_name, 'foreign_key' AS rule, product_id AS row_id FROM products x WHERE x.gender_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM genders y WHERE y.gender_id = x.gender_id)
  UNION ALL
  SELECT 'products' AS table_name, 'age_range_id' AS column_name, 'foreign_key' AS rule, product_id AS row_id FROM products x WHERE x.age_range_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM age_ranges y WHERE y.age_range_id = x.age_range_id)
  UNION ALL
  SELECT 'customer_addresses' AS table_name, 'customer_id' AS column_name, 'foreign_key' AS rule, address_id AS row_id FROM customer_addresses x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = x.customer_id)
  UNION ALL
  SELECT 'receipts' AS table_name, 'customer_id' AS column_name, 'foreign_key' AS rule, receipt_id AS row_id FROM receipts x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = x.customer_id)
  UNION ALL
  SELECT 'receipts' AS table_name, 'address_id' AS column_name, 'foreign_key' AS rule, receipt_id AS row_id FROM receipts x WHERE x.address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_addresses y WHERE y.address_id = x.address_id)
  UNION ALL
  SELECT 'inventory' AS table_name, 'product_id' AS column_name, 'foreign_key' AS rule, inventory_id AS row_id FROM inventory x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
  UNION ALL
  SELECT 'price_updates' AS table_name, 'product_id' AS column_name, 'foreign_key' AS rule, seq AS row_id FROM price_updates x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
  UNION ALL
  SELECT 'receipt_lines' AS table_name, 'product_id' AS column_name, 'foreign_key' AS rule, line_id AS row_id FROM receipt_lines x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
  UNION ALL
  SELECT 'receipt_lines' AS table_name, 'receipt_id' AS column_name, 'foreign_key' AS rule, line_id AS row_id FROM receipt_lines x WHERE x.receipt_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM receipts y WHERE y.receipt_id = x.receipt_id)
  UNION ALL
  SELECT 'products' AS table_name, 'current_price' AS column_name, 'check' AS rule, product_id AS row_id FROM products WHERE NOT (current_price >= 0)
  UNION ALL
  SELECT 'price_updates' AS table_name, 'new_price' AS column_name, 'check' AS rule, seq AS row_id FROM price_updates WHERE NOT (new_price >= 0)
  UNION ALL
  SELECT 'inventory' AS table_name, 'stock' AS column_name, 'check' AS rule, inventory_id AS row_id FROM inventory WHERE NOT (stock >= 0)
  UNION ALL
  SELECT 'receipt_lines' AS table_name, 'unit_price' AS column_name, 'check' AS rule, line_id AS row_id FROM receipt_lines WHERE NOT (unit_price > 0)
  UNION ALL
  SELECT 'receipt_lines' AS table_name, 'quantity' AS column_name, 'check' AS rule, line_id AS row_id FROM receipt_lines WHERE NOT (quantity > 0)
  UNION ALL
  SELECT 'brands' AS table_name, 'brand' AS column_name, 'length' AS rule, brand_id AS row_id FROM brands WHERE length(rtrim(brand, ' ')) > 50
  UNION ALL
  SELECT 'categories' AS table_name, 'category' AS column_name, 'length' AS rule, category_id AS row_id FROM categories WHERE length(rtrim(category, ' ')) > 50
  UNION ALL
  SELECT 'genders' AS table_name, 'gender' AS column_name, 'length' AS rule, gender_id AS row_id FROM genders WHERE length(rtrim(gender, ' ')) > 50
  UNION ALL
  SELECT 'age_ranges' AS table_name, 'age_range' AS column_name, 'length' AS rule, age_range_id AS row_id FROM age_ranges WHERE length(rtrim(age_range, ' ')) > 50
  UNION ALL
  SELECT 'movement_types' AS table_name, 'movement_type' AS column_name, 'length' AS rule, movement_type_id AS row_id FROM movement_types WHERE length(rtrim(movement_type, ' ')) > 50
  UNION ALL
  SELECT 'customers' AS table_name, 'first_name' AS column_name, 'length' AS rule, customer_id AS row_id FROM customers WHERE length(rtrim(first_name, ' ')) > 50
  UNION ALL
  SELECT 'customers' AS table_name, 'last_name' AS column_name, 'length' AS rule, customer_id AS row_id FROM customers WHERE length(rtrim(last_name, ' ')) > 50
  UNION ALL
  SELECT 'customer_addresses' AS table_name, 'address' AS column_name, 'length' AS rule, address_id AS row_id FROM customer_addresses WHERE length(rtrim(address, ' ')) > 50
  UNION ALL
  SELECT 'products' AS table_name, 'product_name' AS column_name, 'length' AS rule, product_id AS row_id FROM products WHERE length(rtrim(product_name, ' ')) > 55
  UNION ALL
  SELECT 'products' AS table_name, 'description' AS column_name, 'length' AS rule, product_id AS row_id FROM products WHERE length(rtrim(description, ' ')) > 100
  UNION ALL
  SELECT 'products' AS table_name, 'current_price' AS column_name, 'money_range' AS rule, product_id AS row_id FROM products WHERE abs(current_price) > 9999.99
  UNION ALL
  SELECT 'price_updates' AS table_name, 'new_price' AS column_name, 'money_range' AS rule, seq AS row_id FROM price_updates WHERE abs(new_price) > 9999.99
  UNION ALL
  SELECT 'receipt_lines' AS table_name, 'unit_price' AS column_name, 'money_range' AS rule, line_id AS row_id FROM receipt_lines WHERE abs(unit_price) > 9999.99
  UNION ALL
  SELECT 'receipt_lines' AS table_name, 'amount' AS column_name, 'money_range' AS rule, line_id AS row_id FROM receipt_lines WHERE abs(unit_price * quantity) > 9999.99
)
