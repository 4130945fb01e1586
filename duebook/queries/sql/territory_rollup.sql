WITH orders AS (
    SELECT *, unnest(['territory', 'country', 'all']) AS rollup_level
    FROM {ledger}
    LEFT JOIN (SELECT DISTINCT territory_id, country_code FROM territories) USING (territory_id)
)
SELECT quarter_start, rollup_level,
    if(rollup_level = 'all', NULL, country_code) AS country_code,
    if(rollup_level = 'territory', territory_id, NULL) AS territory_id,
    count(*) AS order_count, sum(total_due)::DECIMAL(19, 4) AS orders_value,
    count(*) FILTER (term_days = 21) AS extended_orders,
    count(*) FILTER (days_late > 0) AS late_orders,
    count(*) FILTER (paid_date IS NULL) AS unpaid_orders
FROM orders
GROUP BY ALL
