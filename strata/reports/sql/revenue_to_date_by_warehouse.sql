WITH daily AS (
    SELECT warehouse_id, order_date, coalesce(sum(order_value), 0) AS revenue
    FROM silver_orders
    WHERE warehouse_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.*,
    sum(past.revenue) FILTER (past.order_date >= date_trunc('month', today.order_date))
        AS revenue_mtd,
    sum(past.revenue) FILTER (year(past.order_date) = year(today.order_date)) AS revenue_ytd,
    sum(past.revenue) FILTER (
        year(past.order_date) = year(today.order_date) - 1
        AND past.order_date <= today.order_date - INTERVAL 1 YEAR
    ) AS revenue_ytd_prior
FROM daily AS today
JOIN daily AS past ON past.warehouse_id = today.warehouse_id AND past.order_date <= today.order_date
GROUP BY ALL
