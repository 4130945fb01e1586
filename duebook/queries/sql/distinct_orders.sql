-- Each order once, with whole days as business dates.
SELECT DISTINCT order_id, customer_id, territory_id, total_due,
    order_date::DATE AS order_date, paid_date::DATE AS paid_date, entered_at
FROM sales_orders
