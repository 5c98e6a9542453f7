SELECT
    shift_id, employee_id, warehouse_id, zone_assigned, shift_type, shift_date, shift_month,
    hours_worked, picks_completed, units_processed, picks_per_hour, units_per_hour, labor_cost,
    role, first_name, last_name, hourly_rate,
    replace(shift_date::varchar, '-', '')::int AS date_key,
    if(picks_completed > 0, labor_cost / picks_completed, NULL) AS cost_per_pick
FROM silver_labor_shifts
