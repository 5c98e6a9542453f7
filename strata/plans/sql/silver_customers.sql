WITH newest AS (
    SELECT DISTINCT ON (customer_id) * EXCLUDE (_ingested_at)
    FROM raw_customers
    WHERE customer_id IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
)
SELECT
    * REPLACE (
        upper(trim(segment, ' ')) AS segment,
        upper(trim(account_status, ' ')) AS account_status,
        try_cast(trim(created_date) AS date) AS created_date
    ),
    year(try_cast(trim(created_date) AS date))::int AS customer_since_year
FROM newest
