-- Nulls in mandatory columns (all but receipts.address_id, receipts.sold_at and
-- receipt_lines.amount), one row per table, column and row id.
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
)
