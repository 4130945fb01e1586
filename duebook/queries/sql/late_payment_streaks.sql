WITH paid AS (
    SELECT *,
        row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS place,
        row_number() OVER (PARTITION BY customer_id, days_late > 0 ORDER BY order_date, order_id)
            AS place_among_alike,
        count(*) OVER (PARTITION BY customer_id) AS payments
    FROM {ledger}
    WHERE paid_date IS NOT NULL
)
SELECT customer_id, arg_min(order_id, place) AS first_order_id,
    arg_max(order_id, place) AS last_order_id, count(*) AS order_count,
    sum(total_due)::DECIMAL(19, 4) AS late_value, sum(days_late)::BIGINT AS total_overdue_days,
    bool_or(place = payments) AS is_current
FROM paid
WHERE days_late > 0
GROUP BY customer_id, place - place_among_alike
HAVING count(*) >= 3
