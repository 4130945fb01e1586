-- Lists every single day on which an invoice bears interest.
WITH days AS (
    SELECT customer_id, order_id, total_due,
        due_date + 1 + unnest(range(least(paid_date, DATE '2014-09-30') - due_date))::INTEGER AS day
    FROM {ledger} WHERE total_due > 0
),
months AS (
    SELECT customer_id, date_trunc('month', day)::DATE AS month_start,
        count(DISTINCT order_id) AS overdue_orders, sum(total_due)::DECIMAL(38, 4) AS value_days,
        ((sum(total_due) * 10000)::HUGEINT * 8 // 36500 * 0.0001)::DECIMAL(19, 4) AS interest
    FROM days GROUP BY ALL
)
SELECT *, (sum(interest) OVER (PARTITION BY customer_id ORDER BY month_start))::DECIMAL(19, 4)
    AS interest_to_date
FROM months
