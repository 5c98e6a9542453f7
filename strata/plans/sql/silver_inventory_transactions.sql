WITH newest AS (
    SELECT DISTINCT ON (txn_id) * EXCLUDE (_ingested_at)
    FROM raw_inventory_transactions
    WHERE txn_id IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
),
timed AS (
    SELECT *, try_cast(trim(txn_timestamp) AS timestamp) AS moment FROM newest
)
SELECT
    * EXCLUDE (txn_timestamp, performed_by, moment),
    coalesce(qty_before::bigint + qty_change <> qty_after, false) AS qty_mismatch_flag,
    moment AS txn_timestamp,
    moment::date AS txn_date,
    left(moment::varchar, 7) AS txn_month,
    performed_by
FROM timed
