WITH ledgers AS (
    (WITH run AS (SELECT DATE '2014-06-30') FROM {ledger_as_known})
    UNION ALL (WITH run AS (SELECT DATE '2014-07-31') FROM {ledger_as_known})
    UNION ALL (WITH run AS (SELECT DATE '2014-09-30') FROM {ledger_as_known})
    UNION ALL (WITH run AS (SELECT DATE '2014-10-31') FROM {ledger_as_known})
)
SELECT run_date, order_id, if(row_number() OVER runs = 1, 'insert', 'update') AS change_type,
    term_days, due_date, paid_date
FROM ledgers
WINDOW runs AS (PARTITION BY order_id ORDER BY run_date)
QUALIFY (term_days, due_date, paid_date)
    IS DISTINCT FROM lag((term_days, due_date, paid_date)) OVER runs
