-- Distinct receipt lines.
SELECT DISTINCT line_id, receipt_id, product_id, unit_price, quantity, amount FROM receipt_lines
