WITH newest AS (
    SELECT DISTINCT ON (line_id) * EXCLUDE (_ingested_at)
    FROM raw_order_lines
    WHERE line_id IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
)
SELECT
    newest.* REPLACE (try_cast(trim(fulfilled_date) AS date) AS fulfilled_date),
    if(qty_ordered > 0, qty_fulfilled / qty_ordered, 0) AS fulfillment_rate,
    unit_cost,
    category,
    subcategory,
    line_value - qty_fulfilled * unit_cost AS line_margin
FROM newest
LEFT JOIN silver_products USING (sku)
