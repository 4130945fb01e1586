WITH orders AS {distinct_orders},
entries(customer_id, order_id, entry_type, entry_date, amount) AS (
    SELECT customer_id, order_id, 'invoice', order_date, total_due FROM orders
    UNION ALL
    SELECT customer_id, order_id, 'payment', paid_date, -total_due FROM orders
    WHERE paid_date IS NOT NULL
)
SELECT customer_id, row_number() OVER so_far AS entry_no, order_id, entry_type, entry_date, amount,
    (sum(amount) OVER so_far)::DECIMAL(19, 4) AS balance
FROM entries
WINDOW so_far AS (PARTITION BY customer_id ORDER BY entry_date, entry_type = 'payment', order_id)
