-- Each entry with a customer, a total and a usable date.
SELECT DISTINCT e.* REPLACE (d.order_date AS order_date)
FROM order_entries AS e JOIN {apply_defaults} AS d USING (entry_id)
WHERE customer_id IS NOT NULL AND total_due IS NOT NULL AND d.order_date IS NOT NULL
