-- Each listed product once.
SELECT DISTINCT product_id, product_name FROM products
