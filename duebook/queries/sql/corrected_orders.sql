-- Each order once, with the paid date of its latest correction if it has one.
SELECT o.* REPLACE (if(c.order_id IS NULL, o.paid_date, c.paid_date) AS paid_date),
    c.order_id IS NOT NULL AS was_corrected
FROM {distinct_orders} AS o LEFT JOIN {stream_payment_corrections} AS c ON o.order_id = c.order_id
