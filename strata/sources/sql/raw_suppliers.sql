SELECT
    field[1] AS supplier_id,
    field[2] AS company_name,
    field[3] AS contact_name,
    field[4] AS email,
    field[5] AS phone,
    field[6] AS address,
    field[7] AS city,
    field[8] AS country,
    field[9] AS payment_terms,
    whole[10] AS lead_time_days,
    number[11] AS reliability_score,
    flag[12] AS is_preferred,
    field[13] AS since_date,
    stamp[14] AS _ingested_at
FROM feed_fields
WHERE feed = 'raw_suppliers'
