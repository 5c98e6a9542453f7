WITH newest AS (
    SELECT DISTINCT ON (sku) * EXCLUDE (_ingested_at)
    FROM raw_products
    WHERE sku IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
)
SELECT
    *,
    if(unit_price > 0, (unit_price - unit_cost) / unit_price, 0) AS margin_pct,
    length_cm * width_cm * height_cm / 28316.8 AS volume_cuft
FROM newest
