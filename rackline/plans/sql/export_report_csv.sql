-- Lines of the exported CSV: the header, then each default top-customers row in order;
-- fields holding a comma, quote or line break are quoted with inner quotes doubled.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
), fact AS (
  SELECT r.customer_id, CAST(l.unit_price * l.quantity AS DECIMAL(12,2)) AS amount
  FROM lines l
  JOIN receipts r ON r.receipt_id = l.receipt_id
  JOIN products p ON p.product_id = l.product_id
  JOIN categories c ON c.category_id = p.category_id
  JOIN brands b ON b.brand_id = p.brand_id
  WHERE COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00') >= TIMESTAMP '2025-01-01 00:00:00'
), report AS (
  SELECT cu.customer_id, cu.first_name, cu.last_name,
         CAST(SUM(f.amount) AS DECIMAL(22,2)) AS total_spent
  FROM fact f JOIN customers cu ON cu.customer_id = f.customer_id
  GROUP BY cu.customer_id, cu.first_name, cu.last_name
  ORDER BY total_spent DESC, cu.customer_id ASC
  LIMIT 10
), fields AS (
  SELECT ROW_NUMBER() OVER (ORDER BY total_spent DESC, customer_id ASC) AS pos,
         CAST(customer_id AS VARCHAR) AS a,
         first_name AS b, last_name AS c, CAST(total_spent AS VARCHAR) AS d
  FROM report
), quoted AS (
  SELECT pos,
         a,
         CASE WHEN b IS NULL THEN ''
              WHEN b LIKE '%,%' OR b LIKE '%"%' OR b LIKE '%' || chr(10) || '%' OR b LIKE '%' || chr(13) || '%'
              THEN '"' || replace(b, '"', '""') || '"' ELSE b END AS b,
         CASE WHEN c IS NULL THEN ''
              WHEN c LIKE '%,%' OR c LIKE '%"%' OR c LIKE '%' || chr(10) || '%' OR c LIKE '%' || chr(13) || '%'
              THEN '"' || replace(c, '"', '""') || '"' ELSE c END AS c,
         d
  FROM fields
)
SELECT CAST(1 AS INTEGER) AS line_no, 'customer_id,first_name,last_name,total_spent' AS text
WHERE EXISTS (SELECT 1 FROM report)
UNION ALL
SELECT CAST(pos + 1 AS INTEGER), a || ',' || b || ',' || c || ',' || d FROM quoted
