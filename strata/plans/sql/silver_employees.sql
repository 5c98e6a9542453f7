WITH newest AS (
    SELECT DISTINCT ON (employee_id) * EXCLUDE (_ingested_at)
    FROM raw_employees
    WHERE employee_id IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
)
SELECT
    newest.* EXCLUDE (email, shift) REPLACE (try_cast(trim(hire_date) AS date) AS hire_date),
    (DATE '2026-01-01' - try_cast(trim(hire_date) AS date))::int AS tenure_days,
    hourly_rate * 2080 AS annual_cost_est,
    name AS warehouse_name,
    region AS warehouse_region
FROM newest
LEFT JOIN current_warehouses USING (warehouse_id)
