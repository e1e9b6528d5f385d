-- Products with a list price of 0 or more.
SELECT product_id, product_name, current_price FROM products WHERE current_price >= 0
