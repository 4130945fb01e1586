SELECT DISTINCT term_days, customer_id FROM {ledger} WHERE order_date >= '2014-04-01'
