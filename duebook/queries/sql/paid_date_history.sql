WITH steps AS (
    SELECT order_id, paid_date, NULL::BIGINT AS correction_id, NULL::TIMESTAMP AS valid_from
    FROM {distinct_orders} SEMI JOIN payment_corrections USING (order_id)
    UNION
    SELECT order_id, paid_date, correction_id, corrected_at
    FROM payment_corrections WHERE order_id IN (SELECT order_id FROM sales_orders)
),
versions AS (
    SELECT * FROM steps
    QUALIFY correction_id IS NULL OR paid_date IS DISTINCT FROM
        lag(paid_date) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST, correction_id)
)
SELECT order_id, (row_number() OVER in_turn - 1)::INTEGER AS version_no, paid_date, correction_id,
    valid_from, lead(valid_from) OVER in_turn AS valid_to
FROM versions
WINDOW in_turn AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST, correction_id)
