WITH ordered AS (
    SELECT warehouse_id, date_key, count(*) AS n, sum(order_value) AS amount
    FROM gold_fact_orders
    GROUP BY ALL
),
shipped AS (
    SELECT origin_warehouse_id AS warehouse_id, date_key, count(*) AS n, sum(shipping_cost) AS cost
    FROM gold_fact_shipments
    GROUP BY ALL
),
worked AS (
    SELECT warehouse_id, date_key, sum(hours_worked) AS amount, sum(labor_cost) AS cost
    FROM gold_fact_labor
    GROUP BY ALL
),
docked AS (
    SELECT warehouse_id, date_key, count(*) AS n, sum(num_pallets) AS amount
    FROM gold_fact_dock
    GROUP BY ALL
)
SELECT
    warehouse_id,
    date_key,
    warehouse_name,
    coalesce(ordered.n, 0) AS total_orders,
    coalesce(ordered.amount, 0) AS revenue,
    coalesce(shipped.n, 0) AS shipments,
    coalesce(shipped.cost, 0) AS shipping_cost,
    coalesce(worked.amount, 0) AS labor_hours,
    coalesce(worked.cost, 0) AS labor_cost,
    coalesce(docked.n, 0) AS dock_visits,
    coalesce(docked.amount, 0)::bigint AS pallets,
    (shipping_cost + labor_cost) / shipped.n AS cost_per_shipment
FROM ordered
FULL JOIN shipped USING (warehouse_id, date_key)
FULL JOIN worked USING (warehouse_id, date_key)
FULL JOIN docked USING (warehouse_id, date_key)
LEFT JOIN gold_dim_warehouse USING (warehouse_id)
WHERE warehouse_id IS NOT NULL AND date_key IS NOT NULL
