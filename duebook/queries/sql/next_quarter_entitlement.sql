SELECT customer_id, count(*) AS qualifying_orders, term_days AS current_term_days
FROM {ledger}
WHERE earns AND quarter_start = '2014-04-01'
GROUP BY ALL
