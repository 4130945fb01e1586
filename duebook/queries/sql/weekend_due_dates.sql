SELECT order_id, term_days, order_date + term_days AS nominal_date,
    nominal_date + CASE isodow(nominal_date) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END
        AS weekend_due_date
FROM (SELECT *, unnest([14, 21]) AS term_days FROM {distinct_orders})
