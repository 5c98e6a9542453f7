SELECT
    location_id,
    bins.warehouse_id,
    zone,
    count(inventory_id) AS positions,
    coalesce(sum(qty_on_hand * volume_cuft) FILTER (qty_on_hand > 0), 0) AS used_volume_cuft,
    coalesce(sum(qty_on_hand * weight_kg) FILTER (qty_on_hand > 0), 0) AS used_weight_kg,
    if(max_volume_cuft > 0, used_volume_cuft / max_volume_cuft, NULL) AS volume_share,
    if(max_weight_kg > 0, used_weight_kg / max_weight_kg, NULL) AS weight_share
FROM silver_locations AS bins
LEFT JOIN silver_inventory USING (location_id)
LEFT JOIN silver_products USING (sku)
GROUP BY location_id, bins.warehouse_id, zone, max_volume_cuft, max_weight_kg
