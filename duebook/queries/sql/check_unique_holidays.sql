SELECT holiday_date, count(*) AS row_count, min(holiday_id) AS first_holiday_id
FROM holidays
GROUP BY holiday_date
HAVING count(*) > 1
