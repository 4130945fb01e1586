WITH required(table_name, column_name) AS (
    SELECT 'territories', unnest(['territory_id', 'territory_name', 'country_code', 'modified_at'])
    UNION ALL SELECT 'customers', unnest(['customer_id', 'modified_at'])
    UNION ALL SELECT 'products', unnest(['product_id', 'product_name', 'modified_at'])
    UNION ALL SELECT 'sales_orders', unnest(['order_id', 'customer_id', 'total_due', 'order_date'])
    UNION ALL SELECT 'order_lines', unnest(['line_id', 'order_id', 'product_id', 'order_qty'])
),
rules AS (
    SELECT *, 'not_null' AS rule, NULL AS longest FROM required
    UNION ALL VALUES
        ('territories', 'territory_name', 'max_length', 50),
        ('territories', 'country_code', 'max_length', 3),
        ('products', 'product_name', 'max_length', 50)
),
cells AS (
    SELECT * FROM (
        SELECT 'territories' AS table_name, COLUMNS(*)::VARCHAR FROM territories
        UNION ALL BY NAME SELECT 'customers' AS table_name, COLUMNS(*)::VARCHAR FROM customers
        UNION ALL BY NAME SELECT 'products' AS table_name, COLUMNS(*)::VARCHAR FROM products
        UNION ALL BY NAME SELECT 'sales_orders' AS table_name, COLUMNS(*)::VARCHAR FROM sales_orders
        UNION ALL BY NAME SELECT 'order_lines' AS table_name, COLUMNS(*)::VARCHAR FROM order_lines
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name, rule, count(cells.table_name) AS rows_checked,
    count(cells.table_name) FILTER (
        if(
            rule = 'not_null',
            cell IS NULL,
            length(regexp_replace(cell, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > longest
        )
    ) AS violating_rows
FROM rules LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
