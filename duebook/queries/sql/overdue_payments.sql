SELECT customer_id, order_id, days_late AS overdue_days
FROM {ledger}
WHERE days_late > 0 AND order_date BETWEEN '2014-03-01' AND '2014-06-15'
