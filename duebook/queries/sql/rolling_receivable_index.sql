WITH ledger AS {ledger},
quarters AS (SELECT DISTINCT customer_id, quarter_start, quarter_end FROM ledger)
SELECT q.customer_id, q.quarter_start, count(order_id) AS number_of_orders,
    coalesce(sum(total_due), 0)::DECIMAL(19, 4) AS orders_value,
    (
        (sum(-days_late * total_due) * 100000000)::HUGEINT
        // nullif((sum(total_due) * 10000)::HUGEINT, 0) * 0.0001
    )::DECIMAL(19, 4) AS receivable_index
FROM quarters AS q
LEFT JOIN ledger AS o ON o.customer_id = q.customer_id
    AND o.order_date >= q.quarter_start - INTERVAL 9 MONTH AND o.due_date <= q.quarter_end
GROUP BY q.customer_id, q.quarter_start
