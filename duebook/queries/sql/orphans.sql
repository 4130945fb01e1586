-- Every delivered row that refers to a missing parent, once for each broken reference.
SELECT 'customers' AS table_name, customer_id AS row_id,
    'territory_id' AS column_name, territory_id AS missing_id
FROM customers ANTI JOIN territories USING (territory_id)
WHERE territory_id IS NOT NULL
UNION ALL
SELECT 'sales_orders', order_id, 'customer_id', customer_id
FROM sales_orders ANTI JOIN customers USING (customer_id)
UNION ALL
SELECT 'order_lines', line_id, 'product_id', product_id
FROM order_lines ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'order_lines', line_id, 'order_id', order_id
FROM order_lines ANTI JOIN sales_orders USING (order_id)
