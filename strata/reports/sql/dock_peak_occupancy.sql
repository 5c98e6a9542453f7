WITH visits AS (
    FROM silver_dock_activity WHERE warehouse_id IS NOT NULL AND departed_at > arrived_at
),
on_arrival AS (
    SELECT coming.dock_id, coming.warehouse_id, coming.arrived_at, count(*) AS trucks
    FROM visits AS coming
    JOIN visits AS present
        ON present.warehouse_id = coming.warehouse_id
        AND present.arrived_at <= coming.arrived_at
        AND present.departed_at > coming.arrived_at
    GROUP BY ALL
)
SELECT
    warehouse_id,
    arrived_at::date AS activity_date,
    count(*) AS arrivals,
    max(trucks) AS peak_trucks,
    first(arrived_at ORDER BY trucks DESC, arrived_at) AS peak_at,
    num_docks,
    if(num_docks > 0, peak_trucks / num_docks, NULL) AS peak_share
FROM on_arrival
LEFT JOIN gold_dim_warehouse USING (warehouse_id)
GROUP BY warehouse_id, activity_date, num_docks
