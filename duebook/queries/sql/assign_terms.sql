SELECT order_id, customer_id, term_days FROM {ledger}
