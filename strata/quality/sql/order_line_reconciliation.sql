WITH compared AS (
    SELECT
        order_id,
        any_value(order_value) AS order_value,
        any_value(total_lines) AS total_lines,
        count(line_id) AS line_count,
        coalesce(sum(line_value), 0) AS lines_value,
        count(silver_orders.order_id) > 0 AS has_order
    FROM silver_orders
    FULL JOIN silver_order_lines USING (order_id)
    GROUP BY order_id
)
SELECT
    * EXCLUDE (has_order),
    CASE
        WHEN NOT has_order THEN 'no_order'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN total_lines IS NULL OR total_lines <> line_count THEN 'line_count'
        WHEN order_value IS NULL OR abs(order_value - lines_value) > 0.005 THEN 'value'
    END AS issue
FROM compared
WHERE order_id IS NOT NULL AND issue IS NOT NULL
