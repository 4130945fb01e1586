-- The ledger built afresh from all that was entered or changed through the day in "run".
WITH known_orders AS (FROM sales_orders WHERE entered_at::DATE <= (FROM run)),
known_corrections AS (FROM payment_corrections WHERE corrected_at::DATE <= (FROM run)),
known_changes AS (FROM holiday_changes WHERE changed_at::DATE <= (FROM run)),
known_holidays AS (WITH holiday_changes AS (FROM known_changes) FROM {changed_holidays})
SELECT (FROM run) AS run_date, order_id, term_days, due_date, paid_date
FROM (
    WITH sales_orders AS (FROM known_orders), payment_corrections AS (FROM known_corrections),
        holidays AS (FROM known_holidays)
    FROM {correct_and_backfill}
)
