SELECT * FROM {distinct_lines} WHERE order_qty IS NOT NULL
