SELECT * FROM (
    SELECT * FROM {customer_receivables}
    UNION ALL BY NAME
    SELECT * FROM {customer_product_quantities}
)
ORDER BY customer_id, product_id IS NOT NULL, order_qty DESC NULLS LAST, product_id
