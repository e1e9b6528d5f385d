-- What the price history said at every moment when it changed: each update known by
-- then holds until the next one known by then; equal answers in a row are one span.
WITH feed AS (
  SELECT *, MAX(changed_at) OVER (ORDER BY seq) AS known
  FROM (SELECT DISTINCT seq, product_id, changed_at, new_price FROM price_updates)
), ups AS (
  SELECT * FROM feed WHERE product_id IN (SELECT product_id FROM products)
), seen AS (
  SELECT u.seq, m.known AS moment, MIN(v.changed_at) AS valid_to
  FROM ups u
  JOIN (SELECT DISTINCT product_id, known FROM ups) m ON m.product_id = u.product_id AND m.known >= u.known
  LEFT JOIN ups v ON v.product_id = u.product_id AND v.known <= m.known
    AND (v.changed_at > u.changed_at OR (v.changed_at = u.changed_at AND v.seq > u.seq))
  GROUP BY u.seq, m.known
), marked AS (
  SELECT *, ROW_NUMBER() OVER w = 1 OR valid_to IS DISTINCT FROM LAG(valid_to) OVER w AS starts
  FROM seen WINDOW w AS (PARTITION BY seq ORDER BY moment)
), spans AS (
  SELECT seq, valid_to, moment AS known_from, LEAD(moment) OVER (PARTITION BY seq ORDER BY moment) AS known_to
  FROM marked WHERE starts
)
SELECT seq, u.product_id, u.new_price AS price, u.changed_at AS valid_from, s.valid_to, s.known_from, s.known_to
FROM spans s JOIN ups u USING (seq)
WHERE s.valid_to IS NULL OR s.valid_to > u.changed_at
