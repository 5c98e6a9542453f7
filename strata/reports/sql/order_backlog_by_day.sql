WITH stays AS (
    SELECT
        warehouse_id,
        order_date,
        if(first_ship_date IS NULL, NULL, greatest(first_ship_date, order_date)) AS left_on,
        first_ship_date IS NULL
            AND (num_shipments IS NOT NULL OR coalesce(status, '') IN ('SHIPPED', 'DELIVERED'))
            AS left_unseen
    FROM gold_fact_orders
    WHERE warehouse_id IS NOT NULL AND order_date IS NOT NULL
        AND coalesce(status, '') <> 'CANCELLED'
),
days AS (
    SELECT warehouse_id, order_date AS day FROM stays
    UNION
    SELECT warehouse_id, left_on FROM stays WHERE left_on IS NOT NULL
)
SELECT
    warehouse_id,
    day,
    count(*) FILTER (order_date = day) AS placed,
    count(*) FILTER (left_on = day) AS shipped,
    count(*) FILTER (order_date = day AND left_unseen) AS shipped_day_unknown,
    count(*) FILTER (order_date <= day AND coalesce(left_on > day, NOT left_unseen)) AS waiting
FROM days
JOIN stays USING (warehouse_id)
GROUP BY warehouse_id, day
