SELECT
    inventory_id, sku, warehouse_id, location_id, COLUMNS('^qty_'), unit_cost, inventory_value,
    below_reorder, reorder_point, utilization_rate, COLUMNS('^last_'),
    category, subcategory, product_name,
    (DATE '2026-01-01' - last_counted_at::date)::int AS days_since_counted,
    if(qty_available = 0, 'Out of Stock', if(below_reorder, 'Low Stock', 'In Stock'))
        AS stock_status
FROM silver_inventory
