WITH balances AS (
    SELECT customer_id, sum(total_due)::DECIMAL(19, 4) AS open_value
    FROM {distinct_orders}
    WHERE order_date <= '2014-06-30' AND (paid_date IS NULL OR paid_date > '2014-06-30')
    GROUP BY customer_id
    HAVING open_value > 0
)
SELECT *, row_number() OVER so_far AS exposure_rank,
    (sum(open_value) OVER so_far)::DECIMAL(19, 4) AS cumulative_value,
    cumulative_value::DOUBLE / (sum(open_value) OVER ())::DOUBLE AS cumulative_share
FROM balances
WINDOW so_far AS (ORDER BY open_value DESC, customer_id)
