SELECT order_id, o.customer_id,
    o.paid_date AS old_paid_date, n.paid_date AS new_paid_date,
    o.term_days AS old_term_days, n.term_days AS new_term_days,
    o.due_date AS old_due_date, n.due_date AS new_due_date
FROM {build_ledger} AS o JOIN {correct_and_backfill} AS n USING (order_id)
WHERE o.paid_date IS DISTINCT FROM n.paid_date
    OR o.term_days <> n.term_days OR o.due_date <> n.due_date
