WITH RECURSIVE observed AS MATERIALIZED {customer_states},
states(state) AS (VALUES (0), (14), (21)),
shares AS (
    SELECT states.state AS origin, coalesce(observed.state, states.state) AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY states.state) AS share
    FROM states LEFT JOIN observed ON state_before = states.state
    GROUP BY 1, 2
),
mix(quarters_ahead, state, customers) AS (
    SELECT 0, state, count(*)::DOUBLE FROM observed
    WHERE quarter_start = (SELECT max(quarter_start) FROM observed)
    GROUP BY state
    UNION ALL
    SELECT quarters_ahead + 1, target, sum(customers * share)
    FROM mix JOIN shares ON state = origin
    WHERE quarters_ahead < 8
    GROUP BY ALL
)
SELECT quarters_ahead, state AS term_state, coalesce(customers, 0) AS expected_customers
FROM (SELECT state, unnest(range(9))::INTEGER AS quarters_ahead FROM states)
LEFT JOIN mix USING (quarters_ahead, state)
