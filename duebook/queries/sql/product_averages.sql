SELECT product_id, product_name, total_qty // line_count AS avg_qty_per_line,
    ((total_value * 10000)::HUGEINT // line_count * 0.0001)::DECIMAL(19, 4) AS avg_value_per_line
FROM {product_totals} JOIN {distinct_products} USING (product_id)
