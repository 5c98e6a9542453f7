WITH sources (tbl, primary_key) AS (
    VALUES
        ('raw_orders', 'order_id'),
        ('raw_order_lines', 'line_id'),
        ('raw_customers', 'customer_id'),
        ('raw_products', 'sku'),
        ('raw_inventory', 'inventory_id'),
        ('raw_inventory_transactions', 'txn_id'),
        ('raw_shipments', 'shipment_id'),
        ('raw_carriers', 'carrier_id'),
        ('raw_warehouses', 'warehouse_id'),
        ('raw_locations', 'location_id'),
        ('raw_purchase_orders', 'po_id'),
        ('raw_suppliers', 'supplier_id'),
        ('raw_supplier_performance', 'perf_id'),
        ('raw_returns', 'return_id'),
        ('raw_employees', 'employee_id'),
        ('raw_labor_shifts', 'shift_id'),
        ('raw_dock_activity', 'dock_id'),
        ('raw_iot_events', 'event_id'),
        ('raw_date_dim', 'date_key')
)
SELECT
    sources.tbl,
    primary_key,
    count(delivered_keys.tbl) AS "rows",
    count(delivered_keys.tbl) - count(pk) AS pk_nulls,
    count(DISTINCT pk) AS distinct_keys,
    count(pk) - count(DISTINCT pk) AS surplus_rows,
    if(pk_nulls = 0 AND surplus_rows = 0, 'OK', 'FIX') AS status
FROM sources
LEFT JOIN delivered_keys ON sources.tbl = delivered_keys.tbl
GROUP BY sources.tbl, primary_key
ORDER BY sources.tbl
