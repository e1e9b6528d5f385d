-- Customers and revenue by month of first purchase and months since.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity, unit_price * quantity AS amount
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
), dated AS (
  SELECT r.customer_id, DATE_TRUNC('month', COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00'))::DATE AS month, l.amount
  FROM lines l JOIN receipts r USING (receipt_id) JOIN customers USING (customer_id)
), won AS (SELECT customer_id, MIN(month) AS first_month FROM dated GROUP BY customer_id)
SELECT first_month, CAST(DATE_DIFF('month', first_month, month) AS INTEGER) AS months_since,
       COUNT(DISTINCT customer_id) AS customers, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue
FROM dated JOIN won USING (customer_id) GROUP BY ALL
