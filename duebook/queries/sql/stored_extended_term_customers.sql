SELECT DISTINCT customer_id FROM {ledger}
WHERE order_date BETWEEN '2014-04-01' AND '2014-06-30' AND term_days = 21
