-- Contacts that break a rule, one row per rule.
WITH repeated AS (
  SELECT customer_id, kind, contact FROM customer_contacts WHERE contact IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1
)
SELECT 'customer_contacts' AS table_name, 'contact' AS column_name, 'unique' AS rule, contact_id AS row_id
FROM customer_contacts JOIN repeated USING (customer_id, kind, contact)
UNION ALL SELECT 'customer_contacts', 'customer_id', 'foreign_key', contact_id FROM customer_contacts
WHERE customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'customer_contacts', 'contact', 'not_null', contact_id FROM customer_contacts WHERE contact IS NULL
UNION ALL SELECT 'customer_contacts', 'contact', 'length', contact_id FROM customer_contacts
WHERE LENGTH(RTRIM(contact, ' ')) > 50
