WITH earned AS (
    SELECT customer_id, quarter_start AS previous_quarter_start, count(*) AS found
    FROM {qualifying_orders}
    GROUP BY ALL
)
SELECT order_id, customer_id, previous_quarter_start, previous_quarter_end,
    coalesce(found, 0) AS qualifying_orders, if(found > 0, 21, 14) AS term_days
FROM {distinct_orders}
JOIN {previous_quarter_bounds} USING (order_id)
LEFT JOIN earned USING (customer_id, previous_quarter_start)
