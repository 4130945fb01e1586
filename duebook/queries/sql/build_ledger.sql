SELECT order_id, customer_id, territory_id, total_due, order_date, term_days, due_date, paid_date
FROM {ledger}
