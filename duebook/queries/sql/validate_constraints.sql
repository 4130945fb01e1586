WITH declared(table_name, column_name, kind) AS (
    VALUES
        ('territories', 'territory_id', 'primary_key'),
        ('customers', 'customer_id', 'primary_key'),
        ('products', 'product_id', 'primary_key'),
        ('sales_orders', 'order_id', 'primary_key'),
        ('order_lines', 'line_id', 'primary_key'),
        ('customers', 'territory_id', 'foreign_key'),
        ('sales_orders', 'customer_id', 'foreign_key'),
        ('order_lines', 'product_id', 'foreign_key'),
        ('order_lines', 'order_id', 'foreign_key')
),
repeats AS (SELECT table_name, sum(row_count) AS repeated FROM {check_primary_keys} GROUP BY ALL),
broken AS (SELECT table_name, column_name, count(*) AS orphaned FROM {orphans} GROUP BY ALL)
SELECT table_name, column_name, kind, rows_checked,
    coalesce(if(kind = 'primary_key', repeated, orphaned), 0)::BIGINT AS violating_rows,
    violating_rows = 0 AS passed
FROM declared
JOIN {table_sizes} USING (table_name)
LEFT JOIN repeats USING (table_name)
LEFT JOIN broken USING (table_name, column_name)
