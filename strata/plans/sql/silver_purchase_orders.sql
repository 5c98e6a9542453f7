WITH newest AS (
    SELECT DISTINCT ON (po_id) * EXCLUDE (_ingested_at)
    FROM raw_purchase_orders
    WHERE po_id IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
)
SELECT
    newest.* REPLACE (
        try_cast(trim(po_date) AS date) AS po_date,
        try_cast(trim(expected_delivery) AS date) AS expected_delivery,
        try_cast(trim(actual_delivery) AS date) AS actual_delivery,
        upper(trim(status, ' ')) AS status
    ),
    (try_cast(trim(actual_delivery) AS date) - try_cast(trim(po_date) AS date))::int
        AS actual_lead_days,
    if(
        actual_delivery IS NULL OR expected_delivery IS NULL,
        0,
        try_cast(trim(actual_delivery) AS date) - try_cast(trim(expected_delivery) AS date)
    )::int AS days_late,
    company_name AS supplier_name,
    reliability_score,
    is_preferred,
    lead_time_days AS supplier_lead_time_days
FROM newest
LEFT JOIN current_suppliers USING (supplier_id)
