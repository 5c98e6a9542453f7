WITH sold AS (
    SELECT sku, sum(qty_fulfilled) AS units, sum(line_margin) AS margin
    FROM silver_order_lines
    GROUP BY sku
),
returned AS (
    SELECT sku, sum(qty_returned) AS units, sum(refund_amount) AS refunds
    FROM silver_returns
    GROUP BY sku
)
SELECT
    sku,
    coalesce(sold.units, 0)::bigint AS units_sold,
    coalesce(margin, 0) AS line_margin,
    coalesce(returned.units, 0)::bigint AS units_returned,
    coalesce(refunds, 0) AS refund_amount,
    if(units_sold > 0, units_returned / units_sold, NULL) AS return_rate,
    line_margin - refund_amount AS margin_after_refunds
FROM sold
FULL JOIN returned USING (sku)
WHERE sku IS NOT NULL
