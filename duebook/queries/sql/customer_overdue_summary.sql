SELECT customer_id,
    count(*) FILTER (paid_date < due_date) AS early_orders,
    count(*) FILTER (paid_date = due_date) AS on_time_orders,
    count(*) FILTER (paid_date > due_date) AS late_orders,
    count(*) FILTER (paid_date IS NULL) AS unpaid_orders,
    sum(if(paid_date > due_date, total_due, 0))::DECIMAL(19, 4) AS late_value,
    sum(if(paid_date IS NULL, total_due, 0))::DECIMAL(19, 4) AS unpaid_value,
    max(paid_date - due_date) FILTER (paid_date > due_date)::INTEGER AS max_overdue_days
FROM {matured_orders}
GROUP BY customer_id
