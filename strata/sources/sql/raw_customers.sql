SELECT
    field[1] AS customer_id,
    field[2] AS first_name,
    field[3] AS last_name,
    field[4] AS email,
    field[5] AS phone,
    field[6] AS segment,
    field[7] AS account_status,
    number[8] AS credit_limit,
    field[9] AS city,
    field[10] AS state,
    field[11] AS region,
    field[12] AS country,
    field[13] AS created_date,
    stamp[14] AS _ingested_at
FROM feed_fields
WHERE feed = 'raw_customers'
