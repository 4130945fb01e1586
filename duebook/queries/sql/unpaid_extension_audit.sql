WITH ledger AS {ledger},
earned AS (
    SELECT customer_id, quarter_end + 1 AS quarter_start, count(*) AS unpaid_orders,
        sum(total_due)::DECIMAL(19, 4) AS unpaid_value
    FROM ledger
    WHERE earns
    GROUP BY customer_id, quarter_end
    HAVING count(paid_date) = 0
),
extended AS (
    SELECT customer_id, quarter_start, count(*) AS extended_orders,
        sum(total_due)::DECIMAL(19, 4) AS extended_value
    FROM ledger
    WHERE term_days = 21
    GROUP BY ALL
)
SELECT * FROM earned JOIN extended USING (customer_id, quarter_start)
