SELECT
    return_month,
    category,
    reason_group,
    count(*) AS return_count,
    count(*) FILTER (is_resellable) AS resellable_count,
    sum(qty_returned)::bigint AS qty_returned,
    sum(refund_amount) AS refund_amount,
    sum(loss_amount) AS loss_amount,
    avg(days_to_restock) AS avg_days_to_restock
FROM gold_kpi_returns
GROUP BY ALL
