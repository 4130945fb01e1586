WITH keys(table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'territories', territory_id, count(*), count(DISTINCT t) FROM territories AS t GROUP BY 2
    UNION ALL
    SELECT 'customers', customer_id, count(*), count(DISTINCT t) FROM customers AS t GROUP BY 2
    UNION ALL
    SELECT 'products', product_id, count(*), count(DISTINCT t) FROM products AS t GROUP BY 2
    UNION ALL
    SELECT 'sales_orders', order_id, count(*), count(DISTINCT t) FROM sales_orders AS t GROUP BY 2
    UNION ALL
    SELECT 'order_lines', line_id, count(*), count(DISTINCT t) FROM order_lines AS t GROUP BY 2
)
SELECT * FROM keys WHERE row_count > 1
