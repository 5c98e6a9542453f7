SELECT
    warehouse_id,
    row_number() OVER (
        PARTITION BY warehouse_id ORDER BY coalesce(sum(qty_fulfilled), 0) DESC, sku
    )::int AS sku_rank,
    sku,
    product_name,
    coalesce(sum(qty_fulfilled), 0)::bigint AS units,
    coalesce(sum(line_value), 0) AS line_value
FROM silver_order_lines
JOIN silver_orders USING (order_id)
LEFT JOIN silver_products USING (sku)
WHERE sku IS NOT NULL AND warehouse_id IS NOT NULL
GROUP BY warehouse_id, sku, product_name
QUALIFY sku_rank <= 10
