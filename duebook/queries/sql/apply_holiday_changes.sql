-- The ledger built afresh, with the changed holiday list standing in for the delivered one.
WITH changed AS {changed_holidays}
SELECT * FROM (WITH holidays AS (SELECT * FROM changed) SELECT * FROM {build_ledger})
