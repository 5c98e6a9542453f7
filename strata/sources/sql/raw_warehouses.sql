SELECT
    field[1] AS warehouse_id,
    field[2] AS name,
    field[3] AS region,
    field[4] AS address,
    field[5] AS city,
    field[6] AS state,
    field[7] AS zip,
    whole[8] AS capacity_sqft,
    whole[9] AS num_docks,
    whole[10] AS num_zones,
    field[11] AS manager_name,
    field[12] AS phone,
    flag[13] AS is_active,
    stamp[14] AS _ingested_at
FROM feed_fields
WHERE feed = 'raw_warehouses'
