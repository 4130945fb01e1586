-- The number of delivered rows of each keyed table.
SELECT 'territories' AS table_name, count(*) AS rows_checked FROM territories
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'sales_orders', count(*) FROM sales_orders
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
