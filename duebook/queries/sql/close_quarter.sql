SELECT * FROM {build_ledger} WHERE order_date BETWEEN '2014-07-01' AND '2014-09-30'
