SELECT
    order_month,
    gold_dim_product.category,
    price_tier,
    count(*) AS line_count,
    count(*) FILTER (is_backordered) AS backordered_lines,
    sum(qty_ordered)::bigint AS qty_ordered,
    sum(qty_fulfilled)::bigint AS qty_fulfilled,
    sum(line_value) AS line_value,
    sum(line_margin) AS line_margin,
    if(sum(qty_ordered) > 0, sum(qty_fulfilled) / sum(qty_ordered), 0) AS fill_rate
FROM silver_order_lines
LEFT JOIN silver_orders USING (order_id)
LEFT JOIN gold_dim_product USING (sku)
GROUP BY ALL
