SELECT * REPLACE (
    (orders_value * number_of_orders)::DECIMAL(38, 4) AS orders_value,
    number_of_orders * number_of_orders AS number_of_orders
)
FROM {customer_statistics}
ORDER BY customer_id, product_id IS NOT NULL, order_qty DESC NULLS LAST, product_id
