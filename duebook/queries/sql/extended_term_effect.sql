WITH base AS (SELECT order_id, due_date AS base_date FROM {business_due_dates} WHERE term_days = 14)
SELECT quarter_start, count(*) AS order_count, count(*) FILTER (term_days = 21) AS extended_orders,
    sum(if(term_days = 21, total_due, 0))::DECIMAL(19, 4) AS extended_value,
    sum(total_due * (due_date - base_date))::DECIMAL(38, 4) AS extra_value_days,
    count(*) FILTER (paid_date > base_date AND paid_date <= due_date) AS spared_orders
FROM {ledger} JOIN base USING (order_id)
GROUP BY quarter_start
