WITH totals AS (
    SELECT
        sum(order_value)::decimal(38, 6) AS revenue,
        (avg(margin_pct) * 100)::decimal(38, 10) AS margin,
        count(*) AS orders,
        count(*) FILTER (was_on_time) AS punctual
    FROM gold_fact_orders
)
SELECT
    round(revenue, 2)::double AS total_revenue,
    round(margin, 2)::double AS avg_margin_pct,
    orders AS total_orders,
    if(orders > 0, punctual, NULL) AS orders_on_time,
    round((orders_on_time / orders * 100)::decimal(38, 10), 2)::double AS otd_rate_pct
FROM totals
