SELECT product_id, count(*) AS line_count, sum(order_qty)::BIGINT AS total_qty,
    sum(line_total)::DECIMAL(19, 4) AS total_value
FROM {reported_lines}
GROUP BY product_id
