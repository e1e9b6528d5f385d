-- Valid lines of known receipts sold on or after 2025-01-01 (missing times count as 2026-01-01).
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
)
SELECT l.line_id, l.receipt_id, r.customer_id, l.product_id,
       COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00') AS sold_at, l.quantity,
       CAST(l.unit_price * l.quantity AS DECIMAL(12,2)) AS amount
FROM lines l JOIN receipts r ON r.receipt_id = l.receipt_id
WHERE COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00') >= TIMESTAMP '2025-01-01 00:00:00'
