WITH changes AS (
    FROM product_days
    WINDOW in_order AS (PARTITION BY sku ORDER BY export_day)
    QUALIFY row_number() OVER in_order = 1
        OR unit_cost IS DISTINCT FROM lag(unit_cost) OVER in_order
        OR unit_price IS DISTINCT FROM lag(unit_price) OVER in_order
)
SELECT
    sku,
    export_day AS valid_from,
    lead(export_day) OVER (PARTITION BY sku ORDER BY export_day) AS valid_to,
    unit_cost,
    unit_price
FROM changes
