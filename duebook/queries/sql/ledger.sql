-- Walks every customer through the quarters, one at a time.
WITH RECURSIVE options AS MATERIALIZED {term_options},
terms(customer_id, quarter_start, term_days) AS (
    SELECT customer_id, min(quarter_start), 14 FROM options GROUP BY customer_id
    UNION ALL
    SELECT customer_id, (quarter_start + INTERVAL 3 MONTH)::DATE, if(bool_or(earns), 21, 14)
    FROM terms LEFT JOIN options USING (customer_id, quarter_start, term_days)
    WHERE quarter_start < (SELECT max(quarter_start) FROM options)
    GROUP BY customer_id, quarter_start
)
SELECT *, (paid_date - due_date)::INTEGER AS days_late
FROM options JOIN terms USING (customer_id, quarter_start, term_days)
