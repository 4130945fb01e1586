SELECT customer_id, product_id, product_name, sum(order_qty)::BIGINT AS order_qty
FROM {matured_orders}
JOIN {distinct_lines} USING (order_id)
JOIN {distinct_products} USING (product_id)
GROUP BY ALL
