SELECT
    * EXCLUDE (address, zip, capacity_sqft, num_docks, num_zones, manager_name, phone, is_active)
        RENAME (name AS warehouse_name),
    NULL::varchar AS country,
    NULL::varchar AS manager_id,
    capacity_sqft::double AS capacity_sqft,
    num_docks,
    num_zones
FROM current_warehouses
