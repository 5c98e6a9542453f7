SELECT
    sku, product_name, category, subcategory, supplier_id, unit_cost, unit_price, margin_pct,
    weight_kg, volume_cuft, reorder_point, reorder_qty, lead_time_days, is_hazmat, is_perishable,
    if(unit_price >= 500, 'Premium', if(unit_price >= 100, 'Mid', 'Economy')) AS price_tier
FROM silver_products
