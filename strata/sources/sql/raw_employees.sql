SELECT
    field[1] AS employee_id,
    field[2] AS first_name,
    field[3] AS last_name,
    field[4] AS email,
    field[5] AS role,
    field[6] AS warehouse_id,
    field[7] AS shift,
    field[8] AS hire_date,
    number[9] AS hourly_rate,
    flag[10] AS is_active,
    stamp[11] AS _ingested_at
FROM feed_fields
WHERE feed = 'raw_employees'
