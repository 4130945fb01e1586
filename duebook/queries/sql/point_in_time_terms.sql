WITH orders AS {distinct_orders},
known AS (
    -- An order that was not yet entered is given a payment too late to earn anything.
    SELECT * REPLACE (
        CASE
            WHEN entered_at >= next_quarter THEN next_quarter::DATE
            WHEN paid_date < next_quarter THEN paid_date
        END AS paid_date
    )
    FROM (
        SELECT *, date_trunc('quarter', order_date) + INTERVAL 3 MONTH AS next_quarter FROM orders
    )
),
live AS (
    WITH sales_orders AS (SELECT * FROM known)
    SELECT order_id, term_days AS live_term_days FROM {ledger}
)
SELECT customer_id, quarter_start, count(*) AS order_count, term_days, live_term_days
FROM {ledger} JOIN live USING (order_id)
GROUP BY ALL
