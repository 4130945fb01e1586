WITH span AS (
    SELECT min(order_date) AS first_day, max(order_date) + 21 AS final_day,
        (SELECT 3 * count(*) + 3 FROM holidays) AS reach
    FROM {distinct_orders}
),
days AS (
    SELECT *, isodow(calendar_date) > 5 AS is_weekend,
        EXISTS (SELECT 1 FROM holidays WHERE holiday_date = calendar_date) AS is_holiday
    FROM (
        SELECT final_day,
            first_day + unnest(range(final_day - first_day + reach))::INTEGER AS calendar_date
        FROM span
    )
)
SELECT calendar_date, is_weekend, is_holiday,
    min(calendar_date) FILTER (NOT is_weekend AND NOT is_holiday) OVER (ORDER BY calendar_date DESC)
        AS next_business_day,
    date_trunc('quarter', calendar_date)::DATE AS quarter_start
FROM days
QUALIFY calendar_date <= final_day
