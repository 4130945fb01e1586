WITH months AS (
    SELECT last_day(month) AS month_end, last_day(month + INTERVAL 1 MONTH) AS next_end,
        ['not_due', '1_30', '31_60', '61_90', 'over_90'] AS buckets
    FROM generate_series(DATE '2011-01-01', DATE '2014-08-01', INTERVAL 1 MONTH) AS series(month)
)
SELECT month_end,
    buckets[1 + least(greatest(ceil((month_end - due_date) / 30), 0), 4)::INTEGER] AS from_bucket,
    if(
        paid_date <= next_end,
        'paid',
        buckets[1 + least(greatest(ceil((next_end - due_date) / 30), 0), 4)::INTEGER]
    ) AS to_bucket,
    count(*) AS order_count, sum(total_due)::DECIMAL(19, 4) AS orders_value
FROM months
JOIN {ledger} ON order_date <= month_end AND coalesce(paid_date, 'infinity') > month_end
GROUP BY ALL
