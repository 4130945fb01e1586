-- The ledger built afresh, with the merged orders standing in for the delivered ones.
WITH numbered AS (
    SELECT * REPLACE (
        coalesce(
            order_id,
            {highest_order_id} + row_number() OVER (PARTITION BY order_id ORDER BY entry_id)
        ) AS order_id
    )
    FROM {valid_entries}
),
merged AS (
    SELECT * FROM (SELECT * FROM numbered UNION ALL BY NAME SELECT * FROM {distinct_orders})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY entry_id DESC NULLS LAST) = 1
)
SELECT * FROM (WITH sales_orders AS (SELECT * FROM merged) SELECT * FROM {build_ledger})
