SELECT order_id, term_days, due_date, c.paid_date, was_corrected
FROM {ledger} JOIN {corrected_orders} AS c USING (order_id)
