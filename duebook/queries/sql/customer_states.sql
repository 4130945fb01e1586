-- Each customer's term, or 0 without orders, in every quarter since their first order.
WITH active AS (SELECT DISTINCT customer_id, quarter_start, term_days FROM {ledger}),
spans AS (
    SELECT customer_id, min(quarter_start) AS since, max(max(quarter_start)) OVER () AS until
    FROM active
    GROUP BY customer_id
),
quarters AS (
    SELECT customer_id,
        unnest(generate_series(since, until, INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM spans
)
SELECT customer_id, quarter_start, coalesce(term_days, 0) AS state,
    lag(state) OVER (PARTITION BY customer_id ORDER BY quarter_start) AS state_before
FROM quarters LEFT JOIN active USING (customer_id, quarter_start)
