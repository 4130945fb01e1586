-- Terms of 2011 follow from the original paid dates, and later ones from the corrected dates.
WITH RECURSIVE options AS MATERIALIZED (
    SELECT o.* REPLACE (
        if(
            quarter_start < '2011-10-01',
            earns,
            due_date <= quarter_end AND (c.paid_date IS NULL OR c.paid_date < due_date)
        ) AS earns
    )
    FROM {term_options} AS o JOIN {corrected_orders} AS c USING (order_id)
),
terms(customer_id, quarter_start, term_days) AS (
    SELECT DISTINCT customer_id, DATE '2011-04-01', 14 FROM options
    UNION ALL
    SELECT customer_id, (quarter_start + INTERVAL 3 MONTH)::DATE, if(bool_or(earns), 21, 14)
    FROM terms LEFT JOIN options USING (customer_id, quarter_start, term_days)
    WHERE quarter_start < '2014-04-01'
    GROUP BY customer_id, quarter_start
),
filled AS (
    SELECT order_id, term_days, due_date
    FROM options JOIN terms USING (customer_id, quarter_start, term_days)
)
SELECT order_id, customer_id, territory_id, total_due, order_date,
    if(order_date < '2011-04-01', 14, term_days) AS term_days, due_date, paid_date
FROM {corrected_orders} LEFT JOIN filled USING (order_id)
