SELECT product_id, date_trunc('quarter', order_date)::DATE AS quarter_start, count(*) AS line_count,
    sum(order_qty)::BIGINT AS total_qty, sum(line_total)::DECIMAL(19, 4) AS total_value
FROM {distinct_lines} JOIN {distinct_orders} USING (order_id)
GROUP BY ALL
