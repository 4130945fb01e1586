SELECT * FROM {build_ledger}
WHERE customer_id = (
    SELECT first(customer_id ORDER BY order_count DESC, customer_id) FROM {orders_per_customer}
)
