SELECT customer_id, count(*) AS paid_orders, avg(days_late) AS mean_days_late,
    regr_slope(days_late, (order_date - DATE '2011-01-01') / 365) AS days_per_year
FROM {ledger}
WHERE paid_date IS NOT NULL
GROUP BY customer_id
HAVING count(*) >= 5 AND count(DISTINCT order_date) >= 2
