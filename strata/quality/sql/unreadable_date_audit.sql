WITH columns (tbl, column_name, texts) AS (
    SELECT 'raw_orders', 'order_date', list(order_date)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_orders', 'required_date', list(required_date)
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_lines', 'fulfilled_date', list(fulfilled_date)
    FROM raw_order_lines
    UNION ALL
    SELECT 'raw_inventory', 'last_counted_at', list(last_counted_at)
    FROM raw_inventory
    UNION ALL
    SELECT 'raw_inventory', 'last_received_at', list(last_received_at)
    FROM raw_inventory
    UNION ALL
    SELECT 'raw_inventory_transactions', 'txn_timestamp', list(txn_timestamp)
    FROM raw_inventory_transactions
    UNION ALL
    SELECT 'raw_shipments', 'ship_date', list(ship_date)
    FROM raw_shipments
    UNION ALL
    SELECT 'raw_shipments', 'estimated_delivery', list(estimated_delivery)
    FROM raw_shipments
    UNION ALL
    SELECT 'raw_shipments', 'actual_delivery', list(actual_delivery)
    FROM raw_shipments
    UNION ALL
    SELECT 'raw_returns', 'return_date', list(return_date)
    FROM raw_returns
    UNION ALL
    SELECT 'raw_returns', 'restock_date', list(restock_date)
    FROM raw_returns
    UNION ALL
    SELECT 'raw_labor_shifts', 'shift_date', list(shift_date)
    FROM raw_labor_shifts
    UNION ALL
    SELECT 'raw_dock_activity', 'arrived_at', list(arrived_at)
    FROM raw_dock_activity
    UNION ALL
    SELECT 'raw_dock_activity', 'departed_at', list(departed_at)
    FROM raw_dock_activity
    UNION ALL
    SELECT 'raw_iot_events', 'event_timestamp', list(event_timestamp)
    FROM raw_iot_events
),
parsed AS (
    SELECT *, [try_cast(try_cast(trim(t) AS timestamp) AS date) FOR t IN texts] AS days FROM columns
)
SELECT
    tbl,
    column_name,
    coalesce(len(texts), 0) AS "rows",
    coalesce(len(texts) - list_count(texts), 0) AS missing,
    coalesce(list_count(texts) - list_count(days), 0) AS unreadable,
    list_min(days) AS earliest,
    list_max(days) AS latest
FROM parsed
