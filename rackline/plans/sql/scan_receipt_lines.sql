-- Every stored receipt line, repeats included.
SELECT line_id, receipt_id, product_id, unit_price, quantity, amount FROM receipt_lines
