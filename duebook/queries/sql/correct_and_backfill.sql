-- The ledger built afresh, with the corrected orders standing in for the delivered ones.
WITH corrected AS {corrected_orders}
SELECT * FROM (WITH sales_orders AS (SELECT * FROM corrected) SELECT * FROM {build_ledger})
