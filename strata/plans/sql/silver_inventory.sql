WITH newest AS (
    SELECT DISTINCT ON (inventory_id) * EXCLUDE (_ingested_at)
    FROM raw_inventory
    WHERE inventory_id IS NOT NULL AND sku IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
)
SELECT
    stock.* REPLACE (
        try_cast(trim(last_counted_at) AS timestamp) AS last_counted_at,
        try_cast(trim(last_received_at) AS timestamp) AS last_received_at
    ),
    qty_on_hand * stock.unit_cost AS inventory_value,
    qty_available < stock.reorder_point AS below_reorder,
    if(stock.reorder_point > 0, qty_on_hand / stock.reorder_point, NULL) AS utilization_rate,
    product_name,
    category,
    subcategory
FROM newest AS stock
LEFT JOIN silver_products USING (sku)
