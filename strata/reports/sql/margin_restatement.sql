WITH costs AS (
    SELECT
        sku,
        if(export_day = min(export_day) OVER (PARTITION BY sku), DATE '0001-01-01', export_day)
            AS since,
        unit_cost AS cost_then
    FROM product_days
),
sales AS (
    SELECT l.*, order_date, order_month
    FROM silver_order_lines AS l
    JOIN silver_orders USING (order_id)
    WHERE order_date IS NOT NULL AND line_margin IS NOT NULL
)
SELECT
    order_month,
    category,
    count(cost_then) AS line_count,
    sum(line_value - qty_fulfilled * cost_then) AS margin_then,
    sum(line_margin) FILTER (cost_then IS NOT NULL) AS margin_now,
    round(margin_now - margin_then, 2) + 0 AS margin_change
FROM sales
ASOF JOIN costs ON costs.sku = sales.sku AND order_date >= since
GROUP BY order_month, category
HAVING line_count > 0
