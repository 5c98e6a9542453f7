SELECT
    field[1] AS location_id,
    field[2] AS warehouse_id,
    field[3] AS zone,
    field[4] AS aisle,
    field[5] AS bay,
    field[6] AS level,
    field[7] AS position,
    field[8] AS location_type,
    number[9] AS max_weight_kg,
    number[10] AS max_volume_cuft,
    flag[11] AS is_active,
    stamp[12] AS _ingested_at
FROM feed_fields
WHERE feed = 'raw_locations'
