-- The distinct lines of the orders placed in the product report's period.
SELECT * FROM {distinct_lines} JOIN {distinct_orders} USING (order_id)
WHERE order_date BETWEEN '2014-03-01' AND '2014-06-30'
