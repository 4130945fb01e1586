SELECT product_id, coalesce(sum(line_total), 0)::DECIMAL(19, 4) AS sold_value,
    coalesce(sum(line_total) FILTER (days_late > 0), 0)::DECIMAL(19, 4) AS late_value,
    coalesce(sum(line_total) FILTER (paid_date IS NULL), 0)::DECIMAL(19, 4) AS unpaid_value,
    coalesce(sum(line_total * days_late) FILTER (days_late > 0), 0)::DECIMAL(38, 4)
        AS late_value_days
FROM {distinct_lines} JOIN {ledger} USING (order_id)
WHERE due_date <= '2014-09-30'
GROUP BY product_id
