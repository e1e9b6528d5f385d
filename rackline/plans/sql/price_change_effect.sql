-- Sales of a product in the 28 days before and after each of its price changes.
WITH ups AS (
  SELECT DISTINCT seq, product_id, changed_at, new_price FROM price_updates
), chained AS (
  SELECT u.*, COALESCE(LAG(u.new_price) OVER (PARTITION BY u.product_id ORDER BY u.changed_at, u.seq), p.current_price) AS old_price
  FROM ups u JOIN products p USING (product_id)
), changes AS (
  SELECT * FROM chained WHERE new_price <> old_price AND changed_at <= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 28 DAY
), lines AS (
  SELECT l.product_id, l.quantity, l.unit_price * l.quantity AS amount,
         COALESCE(r.sold_at, TIMESTAMP '2026-01-01 00:00:00') AS at
  FROM (SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity FROM receipt_lines) l
  JOIN receipts r USING (receipt_id)
  WHERE l.quantity > 0 AND l.unit_price > 0
)
SELECT c.seq AS price_change_id, c.product_id, c.changed_at, c.old_price, c.new_price,
       CAST(COALESCE(SUM(l.quantity) FILTER (l.at < c.changed_at), 0) AS BIGINT) AS units_before,
       CAST(COALESCE(SUM(l.amount) FILTER (l.at < c.changed_at), 0) AS DECIMAL(22,2)) AS revenue_before,
       CAST(COALESCE(SUM(l.quantity) FILTER (l.at >= c.changed_at), 0) AS BIGINT) AS units_after,
       CAST(COALESCE(SUM(l.amount) FILTER (l.at >= c.changed_at), 0) AS DECIMAL(22,2)) AS revenue_after
FROM changes c
LEFT JOIN lines l ON l.product_id = c.product_id
  AND l.at >= c.changed_at - INTERVAL 28 DAY AND l.at < c.changed_at + INTERVAL 28 DAY
GROUP BY ALL
