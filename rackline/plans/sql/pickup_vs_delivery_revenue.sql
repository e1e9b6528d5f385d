-- Monthly receipts and revenue split into pickup (no address) and delivery.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
)
SELECT CAST(DATE_TRUNC('month', COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00')) AS DATE) AS month,
       CASE WHEN r.address_id IS NULL THEN 'pickup' ELSE 'delivery' END AS fulfilment,
       CAST(COUNT(DISTINCT r.receipt_id) AS BIGINT) AS receipts,
       CAST(SUM(CAST(l.unit_price * l.quantity AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS revenue
FROM lines l JOIN receipts r ON r.receipt_id = l.receipt_id
GROUP BY 1, 2
