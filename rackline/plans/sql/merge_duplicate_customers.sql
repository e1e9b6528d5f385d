WITH RECURSIVE held AS (
  SELECT DISTINCT kind, customer_id,
         CASE kind WHEN 'phone' THEN regexp_replace(contact, '[^0-9]', '', 'g') ELSE lower(trim(contact)) END AS key
  FROM customer_contacts
  WHERE kind IN ('phone', 'email') AND customer_id IN (SELECT customer_id FROM customers)
), usable AS (
  SELECT kind, key FROM held WHERE key <> '' GROUP BY kind, key HAVING count(*) BETWEEN 2 AND 10
), link AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
  FROM held a JOIN held b USING (kind, key) JOIN usable USING (kind, key)
), reach AS (
  SELECT a, b FROM link
  UNION
  SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a
)
SELECT customer_id, coalesce(min(b), customer_id) AS kept_id, greatest(count(b), 1) AS registrations
FROM customers LEFT JOIN reach ON customer_id = a
GROUP BY customer_id
