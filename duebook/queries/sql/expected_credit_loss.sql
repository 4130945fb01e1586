WITH snapshots AS (
    SELECT *, unnest([DATE '2013-06-30', DATE '2014-06-30']) AS day,
        coalesce(paid_date, 'infinity') AS settled,
        ['not_due', '1_30', '31_60', '61_90', 'over_90'] AS buckets
    FROM {ledger}
    WHERE total_due > 0
),
totals AS (
    SELECT buckets[1 + least(greatest(ceil((day - due_date) / 30), 0), 4)::INTEGER] AS bucket,
        count(*) FILTER (day = '2014-06-30') AS open_orders,
        sum(if(day = '2014-06-30', total_due, 0))::DECIMAL(19, 4) AS open_value,
        sum(if(day = '2013-06-30', total_due, 0)) AS open_then,
        sum(if(day = '2013-06-30' AND settled > '2014-06-30', total_due, 0)) AS lost
    FROM snapshots
    WHERE order_date <= day AND settled > day
    GROUP BY ALL
)
SELECT bucket, open_orders, open_value,
    (
        (lost * 100000000)::HUGEINT // nullif((open_then * 10000)::HUGEINT, 0) * 0.0001
    )::DECIMAL(19, 4) AS loss_rate,
    ((open_value * loss_rate * 100000000)::HUGEINT // 10000 * 0.0001)::DECIMAL(19, 4)
        AS expected_loss
FROM totals
