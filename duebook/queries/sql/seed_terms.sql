SELECT * REPLACE (if(order_date <= '2011-06-30', 14, NULL) AS term_days) FROM {load_orders}
