WITH newest AS (
    SELECT DISTINCT ON (location_id) * EXCLUDE (_ingested_at)
    FROM raw_locations
    WHERE location_id IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
)
SELECT * REPLACE (upper(trim(location_type, ' ')) AS location_type)
FROM newest
