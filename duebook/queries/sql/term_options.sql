-- Each order on either term, and whether it then earns the extended term for the next quarter.
SELECT *,
    date_trunc('quarter', order_date)::DATE AS quarter_start,
    last_day(quarter_start + INTERVAL 2 MONTH) AS quarter_end,
    due_date <= quarter_end AND (paid_date IS NULL OR paid_date < due_date) AS earns
FROM {distinct_orders} JOIN {business_due_dates} USING (order_id)
