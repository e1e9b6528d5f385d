-- Every distinct line repriced as unit price times quantity, flagged when the till differed.
WITH lines AS (
  SELECT DISTINCT line_id, unit_price, quantity, amount AS sent_amount,
         CAST(unit_price * quantity AS DECIMAL(12,2)) AS computed
  FROM receipt_lines
)
SELECT line_id, unit_price, quantity, computed AS amount, sent_amount,
       (sent_amount IS NULL OR sent_amount <> computed) AS corrected
FROM lines
