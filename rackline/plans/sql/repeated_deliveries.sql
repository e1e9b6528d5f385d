-- Keys of the line and price feeds carried by more than one row.
SELECT 'receipt_lines' AS table_name, line_id AS row_id, CAST(COUNT(*) AS BIGINT) AS copies,
       COUNT(DISTINCT (line_id, receipt_id, product_id, unit_price, quantity, amount)) = 1 AS identical
FROM receipt_lines GROUP BY line_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'price_updates', seq, CAST(COUNT(*) AS BIGINT),
       COUNT(DISTINCT (seq, product_id, changed_at, new_price)) = 1
FROM price_updates GROUP BY seq HAVING COUNT(*) > 1
