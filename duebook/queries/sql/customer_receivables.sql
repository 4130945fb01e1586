-- Dividing whole numbers of the smallest unit cuts the index toward zero.
SELECT customer_id, sum(total_due)::DECIMAL(19, 4) AS orders_value, count(*) AS number_of_orders,
    (
        (sum(receivable_weight) * 100000000)::HUGEINT
        // nullif((sum(total_due) * 10000)::HUGEINT, 0) * 0.0001
    )::DECIMAL(19, 4) AS receivable_index
FROM {order_receivable_weights}
GROUP BY customer_id
