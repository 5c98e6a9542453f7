WITH known_then AS (
    SELECT DISTINCT ON (order_id) * EXCLUDE (_ingested_at)
    FROM raw_orders
    WHERE order_id IS NOT NULL AND epoch_us(_ingested_at) < epoch_us(TIMESTAMP '2025-12-01')
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
),
both_views AS (
    SELECT warehouse_id, try_cast(trim(order_date) AS date) AS day, order_value, false AS is_now
    FROM known_then
    UNION ALL
    SELECT warehouse_id, order_date, order_value, true FROM silver_orders
)
SELECT
    warehouse_id,
    left(day::varchar, 7) AS order_month,
    count(*) FILTER (NOT is_now) AS orders_then,
    count(*) FILTER (is_now) AS orders_now,
    coalesce(sum(order_value) FILTER (NOT is_now), 0) AS revenue_then,
    coalesce(sum(order_value) FILTER (is_now), 0) AS revenue_now,
    round(revenue_now - revenue_then, 2) + 0 AS revenue_change
FROM both_views
WHERE day < DATE '2025-12-01'
GROUP BY warehouse_id, order_month
