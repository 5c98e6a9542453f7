SELECT DISTINCT ON (carrier_id) * EXCLUDE (_ingested_at)
FROM raw_carriers
WHERE carrier_id IS NOT NULL
ORDER BY _ingested_at DESC, COLUMNS(*) DESC
