-- Pairs of products on at least five common receipts.
WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity, unit_price * quantity AS amount
  FROM receipt_lines WHERE quantity > 0 AND unit_price > 0
), baskets AS (
  SELECT DISTINCT receipt_id, product_id FROM lines
  WHERE receipt_id IN (SELECT receipt_id FROM receipts) AND product_id IN (SELECT product_id FROM products)
), held AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS receipts,
       COUNT(*)::DOUBLE / ANY_VALUE(ha.n) AS share_of_a, COUNT(*)::DOUBLE / ANY_VALUE(hb.n) AS share_of_b,
       COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT receipt_id) FROM baskets)
         / (ANY_VALUE(ha.n)::DOUBLE * ANY_VALUE(hb.n)) AS lift
FROM baskets a JOIN baskets b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id
JOIN held ha ON ha.product_id = a.product_id JOIN held hb ON hb.product_id = b.product_id
GROUP BY a.product_id, b.product_id HAVING COUNT(*) >= 5
