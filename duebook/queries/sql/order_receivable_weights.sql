SELECT order_id, customer_id, total_due, (due_date - paid_date)::INTEGER AS days_early,
    (days_early * total_due)::DECIMAL(19, 4) AS receivable_weight
FROM {matured_orders}
