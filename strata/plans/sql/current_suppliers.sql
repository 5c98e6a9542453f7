SELECT DISTINCT ON (supplier_id) * EXCLUDE (_ingested_at)
FROM raw_suppliers
WHERE supplier_id IS NOT NULL
ORDER BY _ingested_at DESC, COLUMNS(*) DESC
