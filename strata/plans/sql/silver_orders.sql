WITH newest AS (
    SELECT DISTINCT ON (order_id) * EXCLUDE (_ingested_at)
    FROM raw_orders
    WHERE order_id IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
),
tidy AS (
    SELECT * REPLACE (
        try_cast(trim(order_date) AS date) AS order_date,
        try_cast(trim(required_date) AS date) AS required_date,
        upper(trim(status, ' ')) AS status,
        upper(trim(priority, ' ')) AS priority
    )
    FROM newest
)
SELECT
    *,
    (required_date - order_date)::int AS days_to_required,
    left(order_date::varchar, 7) AS order_month,
    year(order_date)::int AS order_year
FROM tidy
