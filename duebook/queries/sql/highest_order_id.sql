SELECT coalesce(max(order_id), 0)
FROM (SELECT order_id FROM sales_orders UNION ALL SELECT order_id FROM order_entries)
