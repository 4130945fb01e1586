SELECT customer_id, count(*) AS open_orders, sum(total_due)::DECIMAL(19, 4) AS open_value,
    sum(if(age <= 0, total_due, 0))::DECIMAL(19, 4) AS not_due,
    sum(if(age BETWEEN 1 AND 30, total_due, 0))::DECIMAL(19, 4) AS days_1_30,
    sum(if(age BETWEEN 31 AND 60, total_due, 0))::DECIMAL(19, 4) AS days_31_60,
    sum(if(age BETWEEN 61 AND 90, total_due, 0))::DECIMAL(19, 4) AS days_61_90,
    sum(if(age > 90, total_due, 0))::DECIMAL(19, 4) AS days_over_90
FROM (SELECT *, DATE '2014-06-30' - due_date AS age FROM {ledger})
WHERE order_date <= '2014-06-30' AND (paid_date IS NULL OR paid_date > '2014-06-30')
GROUP BY customer_id
