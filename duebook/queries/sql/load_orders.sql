SELECT order_id, customer_id, territory_id, total_due, order_date,
    NULL::INTEGER AS term_days, NULL::DATE AS due_date, paid_date
FROM {distinct_orders}
