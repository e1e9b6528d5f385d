-- Per product with a price change: count, opening and final price, net change, largest cut.
WITH ups AS (
  SELECT DISTINCT seq, product_id, changed_at, new_price FROM price_updates
), ordered AS (
  SELECT u.seq, u.product_id, u.changed_at, u.new_price, p.current_price,
         COALESCE(LAG(u.new_price) OVER (PARTITION BY u.product_id ORDER BY u.changed_at, u.seq),
                  p.current_price) AS old_price
  FROM ups u JOIN products p ON p.product_id = u.product_id
), history AS (
  SELECT *, CAST(new_price - old_price AS DECIMAL(12,2)) AS price_delta
  FROM ordered WHERE new_price <> old_price
)
SELECT product_id,
       CAST(COUNT(*) AS BIGINT) AS changes,
       ANY_VALUE(current_price) AS opening_price,
       ARG_MAX(new_price, (changed_at, seq)) AS final_price,
       CAST(ARG_MAX(new_price, (changed_at, seq)) - ANY_VALUE(current_price) AS DECIMAL(13,2)) AS net_change,
       MIN(CASE WHEN price_delta < 0 THEN price_delta END) AS largest_cut
FROM history
GROUP BY product_id
