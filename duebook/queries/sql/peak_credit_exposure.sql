WITH orders AS {distinct_orders},
days AS (SELECT DISTINCT customer_id, unnest([order_date, paid_date]) AS day FROM orders),
balances AS (
    SELECT customer_id, day, sum(total_due)::DECIMAL(19, 4) AS balance
    FROM days JOIN orders USING (customer_id)
    WHERE order_date <= day AND coalesce(paid_date, 'infinity') > day
    GROUP BY ALL
)
SELECT customer_id, balance AS peak_balance, day AS peak_date
FROM balances
WHERE balance > 0
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY balance DESC, day) = 1
