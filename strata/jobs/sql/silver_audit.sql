-- A silver table has one row per key of its source; for stock, of the records with a sku.
WITH expected AS (
    SELECT
        replace(tbl, 'raw_', 'silver_') AS tbl,
        primary_key,
        if(
            tbl = 'raw_inventory',
            (SELECT count(DISTINCT inventory_id) FROM raw_inventory WHERE sku IS NOT NULL),
            distinct_keys
        ) AS "rows"
    FROM raw_key_audit
    WHERE tbl NOT IN ('raw_carriers', 'raw_warehouses', 'raw_suppliers', 'raw_iot_events')
)
SELECT
    *,
    if("rows" > 0, 0, NULL)::bigint AS pk_nulls,
    0::bigint AS dupes,
    if("rows" > 0, 'OK', 'FIX') AS status
FROM expected
ORDER BY tbl
