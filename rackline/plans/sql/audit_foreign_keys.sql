-- Non-null references to missing rows.
SELECT DISTINCT table_name, column_name, rule, CAST(row_id AS BIGINT) AS row_id FROM (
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
)
