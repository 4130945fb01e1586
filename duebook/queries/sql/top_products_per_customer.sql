SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY order_qty DESC)::INTEGER AS qty_rank
FROM {customer_product_quantities}
WHERE order_qty IS NOT NULL
QUALIFY qty_rank <= 3
