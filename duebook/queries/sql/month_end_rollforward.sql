-- Writes out every month's books in full, and takes the balances from them.
WITH months AS (
    SELECT range::DATE AS month_start, last_day(range) AS month_end
    FROM range(DATE '2010-12-01', DATE '2014-11-01', INTERVAL 1 MONTH)
),
holding AS (
    SELECT month_end, order_id, paid_date AS corrected_date, true AS is_corrected
    FROM months JOIN payment_corrections ON corrected_at::DATE <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, order_id ORDER BY corrected_at DESC, correction_id DESC
    ) = 1
),
books AS (
    SELECT territory_id, month_start, month_end, order_date,
        if(entered_at::DATE <= month_end, total_due, 0) AS total,
        if(is_corrected, corrected_date, paid_date) AS paid
    FROM {distinct_orders} CROSS JOIN months LEFT JOIN holding USING (month_end, order_id)
),
balances AS (
    SELECT territory_id, month_end,
        sum(if(order_date < month_start, total, 0) - if(paid < month_start, total, 0)) AS brought,
        sum(if(last_day(order_date) = month_end, total, 0)) AS invoiced,
        sum(if(last_day(paid) = month_end, total, 0)) AS collected,
        sum(if(order_date <= month_end, total, 0) - if(paid <= month_end, total, 0)) AS closing
    FROM books GROUP BY ALL
)
SELECT territory_id, month_end,
    (lag(closing) OVER (PARTITION BY territory_id ORDER BY month_end))::DECIMAL(19, 4)
        AS opening_value,
    (brought - opening_value)::DECIMAL(19, 4) AS restated_value,
    invoiced::DECIMAL(19, 4) AS invoiced_value, collected::DECIMAL(19, 4) AS collected_value,
    closing::DECIMAL(19, 4) AS closing_value
FROM balances QUALIFY month_end >= '2011-01-31'
