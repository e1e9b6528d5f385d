-- Stock of every product averaged over each month's seconds, and the seconds sold out.
WITH levels AS (
  SELECT product_id, changed_at AS start, ARG_MAX(new_stock, stock_change_id) AS stock
  FROM past_stock_changes WHERE changed_at < TIMESTAMP '2024-01-01 00:00:00' GROUP BY product_id, changed_at
), spans AS (
  SELECT *, LEAD(start, 1, TIMESTAMP '2024-01-01 00:00:00') OVER (PARTITION BY product_id ORDER BY start) AS stop FROM levels
), months AS (
  SELECT UNNEST(GENERATE_SERIES((SELECT DATE_TRUNC('month', MIN(start))::TIMESTAMP FROM levels),
                                TIMESTAMP '2023-12-01 00:00:00', INTERVAL 1 MONTH)) AS opens
), cut AS (
  SELECT product_id, opens, stock,
         DATE_DIFF('second', GREATEST(start, opens), LEAST(stop, opens + INTERVAL 1 MONTH)) AS seconds
  FROM spans JOIN months ON start < opens + INTERVAL 1 MONTH AND stop > opens
)
SELECT product_id, CAST(opens AS DATE) AS month, CAST(SUM(seconds) AS BIGINT) AS seconds_covered,
       CAST(COALESCE(SUM(seconds) FILTER (stock <= 1), 0) AS BIGINT) AS seconds_sold_out,
       CAST(SUM(CAST(stock AS BIGINT) * seconds) AS DOUBLE) / CAST(SUM(seconds) AS DOUBLE) AS average_stock
FROM cut GROUP BY product_id, opens
