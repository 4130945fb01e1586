SELECT order_id, total_due, count(line_id) AS line_count,
    sum(line_total)::DECIMAL(19, 4) AS lines_total,
    (total_due - sum(line_total))::DECIMAL(19, 4) AS difference,
    CASE
        WHEN total_due IS NULL THEN 'no_header'
        WHEN count(line_id) = 0 THEN 'no_lines'
        WHEN bool_or(line_total IS NULL) THEN 'unpriced_lines'
        ELSE 'complete'
    END AS status
FROM {distinct_orders} FULL JOIN {distinct_lines} USING (order_id)
GROUP BY order_id, total_due
