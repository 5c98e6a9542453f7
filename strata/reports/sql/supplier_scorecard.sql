WITH years AS (
    SELECT
        supplier_id,
        period_year,
        any_value(supplier_name) AS supplier_name,
        count(*) AS reports,
        count(*) FILTER (score_tier = 'A') AS tier_a_reports,
        count(*) FILTER (score_tier = 'C') AS tier_c_reports,
        avg(composite_score) AS avg_score
    FROM gold_kpi_supplier
    WHERE supplier_id IS NOT NULL AND period_year IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    any_value(earlier.avg_score) AS prior_avg_score,
    count(po_id) AS purchase_orders,
    coalesce(sum(total_cost), 0) AS spend,
    count(*) FILTER (days_late > 0) AS late_orders
FROM years AS this
LEFT JOIN years AS earlier
    ON earlier.supplier_id = this.supplier_id AND earlier.period_year = this.period_year::bigint - 1
LEFT JOIN silver_purchase_orders AS bought
    ON bought.supplier_id = this.supplier_id AND year(po_date) = this.period_year
GROUP BY ALL
