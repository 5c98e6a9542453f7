WITH ledger AS (
    SELECT
        *,
        lag(qty_after) OVER in_order AS previous_qty,
        lead(txn_id) OVER in_order IS NULL AS is_last
    FROM silver_inventory_transactions
    WHERE txn_timestamp IS NOT NULL
    WINDOW in_order AS (PARTITION BY inventory_id ORDER BY txn_timestamp, txn_id)
)
SELECT
    inventory_id,
    qty_on_hand,
    count(txn_id) AS movements,
    count(*) FILTER (qty_mismatch_flag) AS mismatches,
    count(*) FILTER (qty_before <> previous_qty) AS chain_breaks,
    max(qty_after) FILTER (is_last) AS ledger_qty,
    qty_on_hand::bigint - ledger_qty AS drift
FROM silver_inventory
LEFT JOIN ledger USING (inventory_id)
GROUP BY inventory_id, qty_on_hand
