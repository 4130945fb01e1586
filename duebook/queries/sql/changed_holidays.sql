-- The holiday dates once each date's latest valid change has been applied.
WITH latest AS (
    SELECT holiday_date, action FROM holiday_changes
    WHERE holiday_date IS NOT NULL AND action IN ('add', 'withdraw')
    QUALIFY row_number() OVER (PARTITION BY holiday_date ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT holiday_date FROM holidays ANTI JOIN latest USING (holiday_date)
UNION
SELECT holiday_date FROM latest WHERE action = 'add'
