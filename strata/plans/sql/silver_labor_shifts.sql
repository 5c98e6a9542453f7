WITH newest AS (
    SELECT DISTINCT ON (shift_id) * EXCLUDE (_ingested_at)
    FROM raw_labor_shifts
    WHERE shift_id IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
)
SELECT
    newest.* REPLACE (try_cast(trim(shift_date) AS date) AS shift_date),
    left(try_cast(trim(shift_date) AS date)::varchar, 7) AS shift_month,
    if(hours_worked > 0, picks_completed / hours_worked, 0) AS picks_per_hour,
    if(hours_worked > 0, units_processed / hours_worked, 0) AS units_per_hour,
    first_name,
    last_name,
    role,
    hourly_rate,
    hours_worked * hourly_rate AS labor_cost
FROM newest
LEFT JOIN silver_employees USING (employee_id)
