SELECT customer_id FROM {stored_extended_term_customers} SEMI JOIN customers USING (customer_id)
