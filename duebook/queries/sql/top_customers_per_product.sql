WITH buyers AS (
    SELECT product_id, customer_id, sum(coalesce(line_total, 0)) AS bought,
        count(DISTINCT order_id) AS orders
    FROM {reported_lines}
    GROUP BY ALL
)
SELECT product_id, product_name,
    first(customer_id ORDER BY bought DESC, customer_id) AS top_value_customer_id,
    max(bought)::DECIMAL(19, 4) AS top_value,
    first(customer_id ORDER BY orders DESC, customer_id) AS top_orders_customer_id,
    max(orders) AS top_orders
FROM buyers JOIN {distinct_products} USING (product_id)
GROUP BY product_id, product_name
