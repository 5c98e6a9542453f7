SELECT
    field[1] AS carrier_id,
    field[2] AS carrier_name,
    field[3] AS service_level,
    whole[4] AS avg_transit_days,
    number[5] AS cost_per_lb,
    field[6] AS tracking_url,
    flag[7] AS is_active,
    field[8] AS contract_start,
    field[9] AS contract_end,
    field[10] AS account_number,
    stamp[11] AS _ingested_at
FROM feed_fields
WHERE feed = 'raw_carriers'
