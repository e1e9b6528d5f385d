-- Text longer than its limit after trailing spaces, and money outside +-9,999.99.
SELECT DISTINCT table_name, column_name, rule, CAST(row_id AS BIGINT) AS row_id FROM (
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
