SELECT c.customer_id, order_id, (c.paid_date - due_date)::INTEGER AS overdue_days
FROM {ledger} JOIN {corrected_orders} AS c USING (order_id)
WHERE c.paid_date > due_date
