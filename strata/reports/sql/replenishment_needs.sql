WITH stock AS (
    SELECT
        sku,
        warehouse_id,
        coalesce(sum(qty_available), 0)::bigint AS qty_available,
        coalesce(sum(reorder_point), 0)::bigint AS reorder_point,
        (
            SELECT coalesce(sum(qty_ordered), 0)::bigint
            FROM silver_purchase_orders
            WHERE sku = held.sku AND warehouse_id = held.warehouse_id AND status = 'OPEN'
        ) AS qty_on_order
    FROM silver_inventory AS held
    WHERE warehouse_id IS NOT NULL
    GROUP BY sku, warehouse_id
)
SELECT
    stock.*,
    stock.reorder_point - qty_available - qty_on_order AS shortfall,
    supplier_id,
    if(reorder_qty > 0, (shortfall + reorder_qty - 1) // reorder_qty * reorder_qty, shortfall)
        AS suggested_qty
FROM stock
LEFT JOIN silver_products USING (sku)
WHERE shortfall > 0
