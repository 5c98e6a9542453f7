SELECT
    perf_id, months.supplier_id, supplier_name, standing.is_preferred, months.country,
    period_month, period_year, month_label, total_pos, on_time_deliveries, COLUMNS('_rate$'),
    avg_lead_days, composite_score, score_tier, reliability_score
FROM silver_supplier_performance AS months
LEFT JOIN current_suppliers AS standing USING (supplier_id)
