WITH entries AS {valid_entries},
options AS (
    WITH sales_orders AS (SELECT * REPLACE (entry_id AS order_id) FROM entries)
    SELECT * FROM {term_options}
),
entitled AS (
    SELECT DISTINCT customer_id, quarter_end + 1 AS quarter_start, 21 AS granted
    FROM {ledger} WHERE earns
)
SELECT order_id AS entry_id, customer_id, order_date, term_days, due_date
FROM options LEFT JOIN entitled USING (customer_id, quarter_start)
WHERE term_days = coalesce(granted, 14)
