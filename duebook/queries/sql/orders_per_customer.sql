SELECT customer_id, count(*) AS order_count
FROM {distinct_orders}
WHERE order_date < '2011-12-31'
GROUP BY customer_id
ORDER BY order_count DESC, customer_id
