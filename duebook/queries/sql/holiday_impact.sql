SELECT holiday_date, count(order_id) AS delayed_orders,
    coalesce(sum(total_due), 0)::DECIMAL(19, 4) AS delayed_value,
    count(*) FILTER (nominal_date <= quarter_end AND due_date > quarter_end) AS crossing_orders
FROM (SELECT DISTINCT holiday_date FROM holidays WHERE isodow(holiday_date) <= 5)
LEFT JOIN {ledger} ON nominal_date <= holiday_date AND due_date > holiday_date
GROUP BY holiday_date
