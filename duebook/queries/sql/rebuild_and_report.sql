SELECT 'extended_term_customers' AS report, count(*) AS row_count FROM {extended_term_customers}
UNION ALL SELECT 'stored_extended_term_customers', count(*) FROM {stored_extended_term_customers}
UNION ALL SELECT 'overdue_payments', count(*) FROM {overdue_payments}
UNION ALL SELECT 'customer_statistics', count(*) FROM {customer_statistics}
UNION ALL SELECT 'product_statistics', count(*) FROM {product_statistics}
