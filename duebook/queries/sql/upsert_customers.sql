SELECT *, count(*) OVER (PARTITION BY customer_id) AS version_count
FROM {load_customers}
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id ORDER BY modified_at DESC, territory_id DESC NULLS LAST
)
