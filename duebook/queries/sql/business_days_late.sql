WITH days AS (
    SELECT order_id, customer_id, days_late, due_date + 1 + unnest(range(days_late))::INTEGER AS day
    FROM {ledger}
    WHERE days_late > 0
)
SELECT order_id, customer_id, days_late AS overdue_days,
    count(*) FILTER (isodow(day) <= 5 AND holiday_date IS NULL)::INTEGER AS business_days
FROM days LEFT JOIN holidays ON day = holiday_date
GROUP BY ALL
