WITH newest AS (
    SELECT DISTINCT ON (perf_id) * EXCLUDE (_ingested_at)
    FROM raw_supplier_performance
    WHERE perf_id IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
)
SELECT
    newest.*,
    on_time_rate * 0.4 + fill_rate * 0.4 + (1 - defect_rate) * 0.2 AS composite_score,
    if(composite_score >= 0.95, 'A', if(composite_score >= 0.85, 'B', 'C')) AS score_tier,
    company_name AS supplier_name,
    is_preferred,
    country
FROM newest
LEFT JOIN current_suppliers USING (supplier_id)
