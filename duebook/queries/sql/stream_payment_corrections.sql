SELECT order_id, correction_id, paid_date, corrected_at,
    count(*) OVER (PARTITION BY order_id) AS correction_count
FROM (SELECT DISTINCT * FROM payment_corrections)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY corrected_at DESC, correction_id DESC) = 1
