WITH overdue AS (
    SELECT customer_id, order_id, total_due, due_date,
        (DATE '2014-06-30' - due_date)::INTEGER AS overdue_days,
        CASE WHEN overdue_days <= 30 THEN 1 WHEN overdue_days <= 60 THEN 2
            WHEN overdue_days <= 90 THEN 3 ELSE 4 END AS reminder_level
    FROM {ledger}
    WHERE total_due > 0 AND due_date < '2014-06-30' AND coalesce(paid_date > '2014-06-30', true)
)
SELECT *, max(reminder_level) OVER customer AS customer_level,
    (sum(total_due) OVER customer)::DECIMAL(19, 4) AS customer_overdue_value
FROM overdue WINDOW customer AS (PARTITION BY customer_id)
