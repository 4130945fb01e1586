SELECT quarter_start, coalesce(state_before, 0) AS from_term, state AS to_term,
    count(*) AS customer_count
FROM {customer_states}
WHERE from_term > 0 OR to_term > 0
GROUP BY ALL
