WITH newest AS (
    SELECT DISTINCT ON (date_key) * EXCLUDE (_ingested_at)
    FROM raw_date_dim
    WHERE date_key IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
)
SELECT
    * REPLACE (try_cast(trim(full_date) AS date) AS full_date),
    year || '-' || lpad(month_num::varchar, 2, '0') AS month_label
FROM newest
