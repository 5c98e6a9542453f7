WITH newest AS (
    SELECT DISTINCT ON (return_id) * EXCLUDE (_ingested_at)
    FROM raw_returns
    WHERE return_id IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
),
tidy AS (
    SELECT * REPLACE (
        try_cast(trim(return_date) AS date) AS return_date,
        try_cast(trim(restock_date) AS date) AS restock_date,
        upper(trim(condition, ' ')) AS condition
    )
    FROM newest
),
-- The business's groups of return reasons.
reasons (code, label) AS (
    VALUES
        ('DAMAGED', 'Quality'),
        ('DEFECTIVE', 'Quality'),
        ('NOT_AS_DESCRIBED', 'Accuracy'),
        ('WRONG_ITEM', 'Accuracy'),
        ('CHANGED_MIND', 'Customer')
)
SELECT
    tidy.*,
    (restock_date - return_date)::int AS days_to_restock,
    condition IN ('NEW', 'LIKE_NEW') AS is_resellable,
    coalesce(label, 'Other') AS reason_group
FROM tidy
LEFT JOIN reasons ON code = upper(reason_code)
