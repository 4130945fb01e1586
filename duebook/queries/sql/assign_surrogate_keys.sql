SELECT entry_id,
    coalesce(
        brought,
        {highest_order_id} + row_number() OVER (PARTITION BY brought ORDER BY entry_id)
    ) AS order_id,
    brought IS NULL AS is_generated
FROM (SELECT DISTINCT entry_id, order_id AS brought FROM order_entries)
