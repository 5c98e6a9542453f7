SELECT DISTINCT ON (warehouse_id) * EXCLUDE (_ingested_at)
FROM raw_warehouses
WHERE warehouse_id IS NOT NULL
ORDER BY _ingested_at DESC, COLUMNS(*) DESC
