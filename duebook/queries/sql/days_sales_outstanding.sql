WITH orders AS {distinct_orders},
months AS (
    SELECT territory_id, date_trunc('month', order_date)::DATE AS month_start,
        sum(total_due)::DECIMAL(19, 4) AS sales_value
    FROM orders
    GROUP BY ALL
)
SELECT months.territory_id, month_start, sales_value,
    coalesce(sum(total_due), 0)::DECIMAL(19, 4) AS open_value,
    if(sales_value > 0, open_value::DOUBLE / sales_value::DOUBLE * day(last_day(month_start)), NULL)
        AS dso
FROM months
LEFT JOIN orders ON orders.territory_id IS NOT DISTINCT FROM months.territory_id
    AND order_date <= last_day(month_start)
    AND coalesce(paid_date, 'infinity') > last_day(month_start)
GROUP BY months.territory_id, month_start, sales_value
