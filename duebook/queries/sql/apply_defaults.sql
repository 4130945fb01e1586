WITH parsed AS (
    SELECT DISTINCT entry_id, order_date AS given, entered_at,
        if(
            regexp_full_match(order_date, '[0-9]{8}') AND order_date >= '17530101',
            try_strptime(order_date, '%Y%m%d')::DATE,
            NULL
        ) AS day
    FROM order_entries
)
SELECT entry_id, if(given = '', entered_at::DATE, day) AS order_date,
    CASE
        WHEN given IS NULL THEN 'missing'
        WHEN given = '' THEN 'defaulted'
        WHEN day IS NULL THEN 'invalid'
        ELSE 'given'
    END AS date_status
FROM parsed
