-- Passes each product's id along the links until nothing smaller arrives anywhere.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS origin, unnest([product_b, product_a]) AS target
    FROM {products_bought_together}
    WHERE 10 * shared_orders >= orders_a + orders_b - shared_orders
),
reached(product_id, from_id) AS (
    SELECT product_id, product_id FROM order_lines
    UNION
    SELECT target, from_id FROM reached JOIN links ON product_id = origin WHERE from_id < target
)
SELECT product_id, min(from_id) AS group_id, count(*) OVER (PARTITION BY min(from_id)) AS group_size
FROM reached
GROUP BY product_id
