SELECT
    warehouse_id,
    category,
    count(*) AS positions,
    count(DISTINCT sku) AS distinct_skus,
    count(*) FILTER (stock_status = 'Out of Stock') AS out_of_stock,
    count(*) FILTER (stock_status = 'Low Stock') AS low_stock,
    count(*) - count(last_counted_at) AS never_counted,
    sum(qty_on_hand)::bigint AS qty_on_hand,
    sum(inventory_value) AS inventory_value,
    avg(days_since_counted) AS avg_days_since_counted
FROM gold_fact_inventory
GROUP BY ALL
