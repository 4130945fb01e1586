SELECT * FROM {distinct_lines}
