-- Receipts with a missing sale time set to the load time 2026-01-01.
SELECT receipt_id, customer_id, address_id,
       COALESCE(sold_at, TIMESTAMP '2026-01-01 00:00:00') AS sold_at
FROM receipts
