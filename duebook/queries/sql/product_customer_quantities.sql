SELECT product_id, customer_id, sum(order_qty)::BIGINT AS order_qty, count(*) AS line_count
FROM {reported_lines} SEMI JOIN products USING (product_id)
GROUP BY ALL
