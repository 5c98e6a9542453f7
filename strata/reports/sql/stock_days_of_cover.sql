WITH stock AS (
    SELECT
        sku,
        warehouse_id,
        sum(qty_on_hand)::bigint AS qty_on_hand,
        coalesce(sum(inventory_value), 0) AS inventory_value
    FROM silver_inventory
    WHERE warehouse_id IS NOT NULL
    GROUP BY sku, warehouse_id
),
picks AS (
    SELECT
        sku,
        warehouse_id,
        -sum(qty_change) FILTER (txn_date >= DATE '2026-01-01' - 90) AS units,
        max(txn_date) AS last_picked_on
    FROM silver_inventory_transactions
    WHERE upper(trim(txn_type, ' ')) = 'PICK' AND qty_change < 0 AND txn_date < DATE '2026-01-01'
    GROUP BY sku, warehouse_id
)
SELECT
    stock.*,
    coalesce(units, 0)::bigint AS units_picked,
    last_picked_on,
    qty_on_hand / (units / 90) AS days_of_cover
FROM stock
LEFT JOIN picks USING (sku, warehouse_id)
WHERE qty_on_hand > 0
