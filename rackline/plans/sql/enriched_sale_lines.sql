-- Valid lines with receipt, customer, product and labels; missing sale times become 2026-01-01.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
)
SELECT l.line_id, l.receipt_id, COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00') AS sold_at,
       r.address_id, cu.customer_id, cu.first_name, cu.last_name,
       p.product_id, p.product_name, b.brand, c.category, g.gender, a.age_range,
       l.unit_price, l.quantity, CAST(l.unit_price * l.quantity AS DECIMAL(12,2)) AS amount
FROM lines l
JOIN receipts r ON r.receipt_id = l.receipt_id
JOIN customers cu ON cu.customer_id = r.customer_id
JOIN products p ON p.product_id = l.product_id
JOIN categories c ON c.category_id = p.category_id
JOIN brands b ON b.brand_id = p.brand_id
JOIN genders g ON g.gender_id = p.gender_id
JOIN age_ranges a ON a.age_range_id = p.age_range_id
