WITH spells AS (
    SELECT customer_id, quarter_start,
        max(quarter_start) FILTER (state IS DISTINCT FROM state_before)
            OVER (PARTITION BY customer_id ORDER BY quarter_start) AS valid_from
    FROM {customer_states}
)
SELECT customer_id, valid_from, max(quarter_end) AS valid_to, term_days, count(*) AS order_count,
    sum(total_due)::DECIMAL(19, 4) AS orders_value
FROM {ledger} JOIN spells USING (customer_id, quarter_start)
GROUP BY ALL
