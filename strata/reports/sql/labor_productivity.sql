WITH totals AS (
    SELECT
        warehouse_id,
        shift_month,
        role,
        shift_type,
        count(*) AS shifts,
        count(DISTINCT employee_id) AS employees,
        sum(hours_worked) AS hours_worked,
        coalesce(sum(picks_completed), 0)::bigint AS picks,
        coalesce(sum(labor_cost), 0) AS labor_cost
    FROM gold_fact_labor
    WHERE hours_worked > 0
    GROUP BY ALL
)
SELECT
    *,
    picks / hours_worked AS picks_per_hour,
    if(picks > 0, labor_cost / picks, NULL) AS cost_per_pick
FROM totals
