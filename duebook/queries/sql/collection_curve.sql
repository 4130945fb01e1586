SELECT date_trunc('month', order_date)::DATE AS month_start, term_days, age_days,
    count(*) AS cohort_orders, sum(total_due)::DECIMAL(19, 4) AS cohort_value,
    count(*) FILTER (paid_date <= order_date + age_days) AS paid_orders,
    sum(if(paid_date <= order_date + age_days, total_due, 0))::DECIMAL(19, 4) AS paid_value
FROM (SELECT *, unnest([7, 14, 21, 30, 60, 90]) AS age_days FROM {ledger})
WHERE last_day(order_date) + age_days <= '2014-09-30'
GROUP BY ALL
