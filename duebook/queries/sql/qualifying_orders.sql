SELECT order_id, customer_id, quarter_start, due_date,
    if(paid_date IS NULL, 'unpaid', 'paid_early') AS reason
FROM {ledger}
WHERE earns
