-- Tries the days after each nominal date. Three for every holiday outlast any run of them.
WITH dated AS {weekend_due_dates},
tried AS (
    SELECT nominal_date, nominal_date + unnest(range(reach))::INTEGER AS day
    FROM (SELECT DISTINCT nominal_date, (SELECT 3 * count(*) + 3 FROM holidays) AS reach FROM dated)
),
rolled AS (
    SELECT nominal_date, min(day) AS due_date
    FROM tried ANTI JOIN holidays ON day = holiday_date
    WHERE isodow(day) <= 5
    GROUP BY nominal_date
)
SELECT dated.*, due_date FROM dated JOIN rolled USING (nominal_date)
