SELECT * FROM (
    SELECT * FROM {product_averages}
    UNION ALL BY NAME
    SELECT * FROM {product_customer_quantities}
)
ORDER BY product_id, customer_id IS NOT NULL, order_qty DESC NULLS LAST, customer_id
