SELECT
    month_label,
    region,
    segment,
    count(*) AS total_orders,
    count(DISTINCT customer_id) AS customers,
    sum(order_value) AS revenue,
    sum(total_margin) AS total_margin,
    if(sum(total_line_value) > 0, sum(total_margin) / sum(total_line_value), 0) AS margin_pct,
    count(*) FILTER (was_on_time) / count(*) AS otd_rate
FROM gold_fact_orders
LEFT JOIN gold_dim_date USING (date_key)
LEFT JOIN gold_dim_customer USING (customer_id)
GROUP BY ALL
