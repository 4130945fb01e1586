WITH counts(table_name, rows_read, different, rows_loaded) AS (
    SELECT 'holidays', count(*), count(DISTINCT t), (SELECT count(*) FROM {load_holidays})
    FROM holidays AS t
    UNION ALL
    SELECT 'territories', count(*), count(DISTINCT t), (SELECT count(*) FROM {load_territories})
    FROM territories AS t
    UNION ALL
    SELECT 'customers', count(*), count(DISTINCT t), (SELECT count(*) FROM {load_customers})
    FROM customers AS t
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT t), (SELECT count(*) FROM {load_products})
    FROM products AS t
    UNION ALL
    SELECT 'sales_orders', count(*), count(DISTINCT t), (SELECT count(*) FROM {load_orders})
    FROM sales_orders AS t
    UNION ALL
    SELECT 'order_lines', count(*), count(DISTINCT t), (SELECT count(*) FROM {load_order_lines})
    FROM order_lines AS t
)
SELECT table_name, rows_read, rows_read - different AS rows_repeated,
    different - rows_loaded AS rows_rejected, rows_loaded
FROM counts
