SELECT order_id, order_date,
    (date_trunc('quarter', order_date) - INTERVAL 3 MONTH)::DATE AS previous_quarter_start,
    date_trunc('quarter', order_date)::DATE - 1 AS previous_quarter_end
FROM {distinct_orders}
