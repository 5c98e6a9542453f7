WITH contents AS (
    SELECT order_id, sku, count(*) OVER (PARTITION BY sku) AS sku_orders
    FROM silver_order_lines
    WHERE order_id IS NOT NULL AND sku IS NOT NULL
    GROUP BY order_id, sku
)
SELECT
    a.sku AS sku_a,
    b.sku AS sku_b,
    count(*) AS orders_together,
    a.sku_orders AS orders_a,
    b.sku_orders AS orders_b,
    orders_together / (orders_a + orders_b - orders_together) AS affinity
FROM contents AS a
JOIN contents AS b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY sku_a, sku_b, orders_a, orders_b
HAVING count(*) >= 3
