WITH months AS (
    SELECT left(start::varchar, 7) AS month_label
    FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS starts (start)
)
SELECT
    inventory_id,
    month_label,
    last(qty_after ORDER BY txn_timestamp, txn_id) AS closing_qty,
    count(*) FILTER (txn_month = month_label) AS movements,
    coalesce(sum(qty_change) FILTER (txn_month = month_label), 0)::bigint AS net_change
FROM silver_inventory_transactions
JOIN months ON txn_month <= month_label
WHERE inventory_id IS NOT NULL AND qty_after IS NOT NULL
GROUP BY ALL
