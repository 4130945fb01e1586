SELECT * FROM {build_ledger}
WHERE order_date BETWEEN '2011-03-01' AND '2014-06-15' AND due_date <= '2014-06-15'
