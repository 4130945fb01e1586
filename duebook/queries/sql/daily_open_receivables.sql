WITH ledger AS {ledger},
days AS (
    SELECT territory_id,
        unnest(generate_series(DATE '2011-01-01', DATE '2014-09-30', INTERVAL 1 DAY))::DATE
            AS balance_date
    FROM (SELECT DISTINCT territory_id FROM ledger)
)
SELECT days.territory_id, balance_date, count(order_id) AS open_orders,
    coalesce(sum(total_due), 0)::DECIMAL(19, 4) AS open_value,
    coalesce(sum(total_due) FILTER (due_date < balance_date), 0)::DECIMAL(19, 4) AS overdue_value
FROM days
LEFT JOIN ledger ON ledger.territory_id IS NOT DISTINCT FROM days.territory_id
    AND order_date <= balance_date AND coalesce(paid_date, 'infinity') > balance_date
GROUP BY days.territory_id, balance_date
