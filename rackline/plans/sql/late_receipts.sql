-- Receipts sold more than an hour before the newest earlier-arrived sale time.
WITH timed AS (
  SELECT receipt_id, sold_at,
         MAX(sold_at) OVER (ORDER BY receipt_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_sold_at
  FROM receipts WHERE sold_at IS NOT NULL
)
SELECT receipt_id, sold_at, max_prior_sold_at,
       CAST(DATE_DIFF('second', sold_at, max_prior_sold_at) AS BIGINT) AS late_seconds
FROM timed
WHERE sold_at < max_prior_sold_at - INTERVAL 3600 SECOND
