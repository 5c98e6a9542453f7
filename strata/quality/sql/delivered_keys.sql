-- The key of every delivered record, as text.
SELECT 'raw_orders' AS tbl, order_id::varchar AS pk FROM raw_orders
UNION ALL SELECT 'raw_order_lines', line_id::varchar FROM raw_order_lines
UNION ALL SELECT 'raw_customers', customer_id::varchar FROM raw_customers
UNION ALL SELECT 'raw_products', sku::varchar FROM raw_products
UNION ALL SELECT 'raw_inventory', inventory_id::varchar FROM raw_inventory
UNION ALL SELECT 'raw_inventory_transactions', txn_id::varchar FROM raw_inventory_transactions
UNION ALL SELECT 'raw_shipments', shipment_id::varchar FROM raw_shipments
UNION ALL SELECT 'raw_carriers', carrier_id::varchar FROM raw_carriers
UNION ALL SELECT 'raw_warehouses', warehouse_id::varchar FROM raw_warehouses
UNION ALL SELECT 'raw_locations', location_id::varchar FROM raw_locations
UNION ALL SELECT 'raw_purchase_orders', po_id::varchar FROM raw_purchase_orders
UNION ALL SELECT 'raw_suppliers', supplier_id::varchar FROM raw_suppliers
UNION ALL SELECT 'raw_supplier_performance', perf_id::varchar FROM raw_supplier_performance
UNION ALL SELECT 'raw_returns', return_id::varchar FROM raw_returns
UNION ALL SELECT 'raw_employees', employee_id::varchar FROM raw_employees
UNION ALL SELECT 'raw_labor_shifts', shift_id::varchar FROM raw_labor_shifts
UNION ALL SELECT 'raw_dock_activity', dock_id::varchar FROM raw_dock_activity
UNION ALL SELECT 'raw_iot_events', event_id::varchar FROM raw_iot_events
UNION ALL SELECT 'raw_date_dim', date_key::varchar FROM raw_date_dim
