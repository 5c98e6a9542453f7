SELECT
    whole[1] AS date_key,
    field[2] AS full_date,
    whole[3] AS day_of_week,
    field[4] AS day_name,
    whole[5] AS week_num,
    whole[6] AS month_num,
    field[7] AS month_name,
    whole[8] AS quarter,
    whole[9] AS year,
    field[10] AS fiscal_period,
    flag[11] AS is_weekend,
    flag[12] AS is_holiday,
    stamp[13] AS _ingested_at
FROM feed_fields
WHERE feed = 'raw_date_dim'
