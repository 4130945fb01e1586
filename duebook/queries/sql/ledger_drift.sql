SELECT quarter_start, count(*) AS order_count,
    count(*) FILTER (stored.term_days <> fresh.term_days) AS stale_terms,
    count(*) FILTER (stored.due_date <> fresh.due_date) AS stale_due_dates
FROM {ledger} AS stored JOIN {correct_and_backfill} AS fresh USING (order_id)
GROUP BY quarter_start
