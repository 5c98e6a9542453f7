SELECT
    field[1] AS po_id,
    field[2] AS supplier_id,
    field[3] AS sku,
    field[4] AS warehouse_id,
    field[5] AS po_date,
    field[6] AS expected_delivery,
    field[7] AS actual_delivery,
    field[8] AS status,
    whole[9] AS qty_ordered,
    number[10] AS unit_cost,
    number[11] AS total_cost,
    flag[12] AS is_on_time,
    stamp[13] AS _ingested_at
FROM feed_fields
WHERE feed = 'raw_purchase_orders'
