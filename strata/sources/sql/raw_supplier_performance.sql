SELECT
    field[1] AS perf_id,
    field[2] AS supplier_id,
    number[3] AS on_time_rate,
    number[4] AS fill_rate,
    number[5] AS defect_rate,
    number[6] AS avg_lead_days,
    number[7] AS score,
    whole[8] AS total_pos,
    whole[9] AS on_time_deliveries,
    whole[10] AS period_month,
    whole[11] AS period_year,
    field[12] AS month_label,
    stamp[13] AS _ingested_at
FROM feed_fields
WHERE feed = 'raw_supplier_performance'
