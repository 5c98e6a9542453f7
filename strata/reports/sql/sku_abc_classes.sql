WITH ranked AS (
    SELECT
        sku,
        count(*) AS line_count,
        row_number() OVER best_first AS sku_rank,
        sum(count(*)) OVER best_first AS so_far,
        sum(count(*)) OVER () AS total
    FROM silver_order_lines
    WHERE sku IS NOT NULL
    GROUP BY sku
    WINDOW best_first AS (ORDER BY count(*) DESC, sku)
)
SELECT
    sku,
    line_count,
    sku_rank,
    so_far / total AS cumulative_share,
    CASE
        WHEN so_far - line_count < 0.80 * total THEN 'A'
        WHEN so_far - line_count < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
