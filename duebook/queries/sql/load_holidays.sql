SELECT min(holiday_id) AS holiday_id, holiday_date FROM holidays GROUP BY holiday_date
