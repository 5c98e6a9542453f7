WITH judged AS (
    SELECT
        warehouse_id,
        order_month,
        (
            SELECT bool_and(coalesce(qty_fulfilled >= qty_ordered, false))
            FROM silver_order_lines
            WHERE order_id = o.order_id
        ) AS in_full,
        (
            SELECT bool_and(coalesce(actual_delivery <= required_date, false))
            FROM silver_shipments
            WHERE order_id = o.order_id
        ) AS on_time
    FROM silver_orders AS o
    WHERE status IS NULL OR status <> 'CANCELLED'
)
SELECT
    warehouse_id,
    order_month,
    count(*) AS total_orders,
    count(*) FILTER (in_full) AS in_full_orders,
    count(*) FILTER (on_time) AS on_time_orders,
    count(*) FILTER (in_full AND on_time) AS otif_orders,
    otif_orders / total_orders AS otif_rate
FROM judged
GROUP BY warehouse_id, order_month
