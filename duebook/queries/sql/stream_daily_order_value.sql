SELECT order_date AS order_day, territory_id, count(*) AS order_count,
    sum(total_due)::DECIMAL(19, 4) AS orders_value,
    count(*) FILTER (entered_at::DATE > order_date) AS late_entries
FROM {distinct_orders}
GROUP BY ALL
