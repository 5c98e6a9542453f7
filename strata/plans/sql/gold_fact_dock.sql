SELECT
    dock_id, warehouse_id, carrier_id, shipment_id, COLUMNS('^activity_'),
    duration_minutes, num_pallets, pallets_per_hour, is_inbound,
    replace(activity_date::varchar, '-', '')::int AS date_key
FROM silver_dock_activity
