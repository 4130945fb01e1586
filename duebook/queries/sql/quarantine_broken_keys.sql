WITH bad_customers AS (
    SELECT customer_id AS row_id, 'missing_territory' AS reason
    FROM {upsert_customers} ANTI JOIN territories USING (territory_id)
    WHERE territory_id IS NOT NULL
),
checked_orders AS (
    SELECT order_id AS row_id,
        CASE
            WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'missing_customer'
            WHEN customer_id IN (SELECT row_id FROM bad_customers) THEN 'rejected_customer'
        END AS reason
    FROM sales_orders
),
bad_orders AS (SELECT * FROM checked_orders WHERE reason IS NOT NULL),
checked_lines AS (
    SELECT line_id AS row_id,
        CASE
            WHEN order_id NOT IN (SELECT order_id FROM sales_orders) THEN 'missing_order'
            WHEN order_id IN (SELECT row_id FROM bad_orders) THEN 'rejected_order'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'missing_product'
        END AS reason
    FROM order_lines
)
SELECT 'customers' AS table_name, * FROM bad_customers
UNION SELECT 'sales_orders', * FROM bad_orders
UNION SELECT 'order_lines', * FROM checked_lines WHERE reason IS NOT NULL
