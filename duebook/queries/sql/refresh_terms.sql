WITH stored AS (
    SELECT l.* REPLACE (c.paid_date AS paid_date)
    FROM {ledger} AS l JOIN {corrected_orders} AS c USING (order_id)
)
SELECT order_id, term_days AS old_term_days,
    CASE
        WHEN order_date NOT BETWEEN '2012-01-01' AND '2014-06-30' THEN term_days
        WHEN EXISTS (
            SELECT 1 FROM stored AS p
            WHERE p.customer_id = o.customer_id AND p.quarter_end = o.quarter_start - 1
                AND p.due_date <= p.quarter_end
                AND (p.paid_date IS NULL OR p.paid_date < p.due_date)
        ) THEN 21
        ELSE 14
    END AS term_days,
    due_date, paid_date
FROM stored AS o
