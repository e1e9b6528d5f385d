-- Lateness of each till's receipts; the wait is the smallest second that at most 1 % exceed.
WITH late AS (
  SELECT t.till_id, GREATEST(0, COALESCE(DATE_SUB('second', r.sold_at, MAX(r.sold_at) OVER (
           PARTITION BY t.till_id ORDER BY r.receipt_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 0)) AS s
  FROM receipts r JOIN receipt_tills t USING (receipt_id) WHERE r.sold_at IS NOT NULL
), ranked AS (
  SELECT till_id, s, COUNT(*) OVER (PARTITION BY till_id) AS n,
         COUNT(*) OVER (PARTITION BY till_id ORDER BY s DESC RANGE UNBOUNDED PRECEDING)
         - COUNT(*) OVER (PARTITION BY till_id, s) AS above
  FROM late
)
SELECT till_id, COUNT(*) AS receipts, COUNT(*) FILTER (s > 0) AS late_receipts, MAX(s) AS max_late_seconds,
       MIN(s) FILTER (100 * above <= n) AS wait_seconds
FROM ranked GROUP BY till_id
