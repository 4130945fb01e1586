SELECT *, due_date <= '2014-06-15' AS is_matured
FROM {build_ledger}
WHERE order_date BETWEEN '2014-03-01' AND '2014-06-15'
