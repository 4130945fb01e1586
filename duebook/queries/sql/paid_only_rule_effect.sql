WITH orders AS {distinct_orders},
stricter AS (
    -- An unpaid order is given a payment too late to earn anything.
    WITH sales_orders AS (
        SELECT * REPLACE (coalesce(paid_date, order_date + 365) AS paid_date) FROM orders
    )
    SELECT order_id, term_days AS strict_term, due_date AS strict_due FROM {ledger}
)
SELECT quarter_start, count(*) FILTER (term_days = 21) AS extended_orders,
    count(*) FILTER (strict_term < term_days) AS losing_orders,
    sum(if(strict_term < term_days, total_due, 0))::DECIMAL(19, 4) AS losing_value,
    count(*) FILTER (strict_term > term_days) AS gaining_orders,
    count(*) FILTER (paid_date <= due_date AND paid_date > strict_due) AS newly_late_orders
FROM {ledger} JOIN stricter USING (order_id)
GROUP BY quarter_start
