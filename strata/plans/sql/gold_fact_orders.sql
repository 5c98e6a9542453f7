SELECT
    o.order_id,
    customer_id,
    warehouse_id,
    replace(order_date::varchar, '-', '')::int AS date_key,
    order_date, order_month, order_year, status, priority, order_value,
    lines.* REPLACE (coalesce(margin_pct, if(total_line_value > 0, NULL, 0)) AS margin_pct),
    shipments.*,
    (first_ship_date - order_date)::int AS days_to_ship,
    days_to_required
FROM silver_orders AS o
LEFT JOIN LATERAL (
    SELECT
        sum(line_value) AS total_line_value,
        sum(line_margin) AS total_margin,
        if(total_line_value > 0, total_margin / total_line_value, NULL) AS margin_pct,
        sum(qty_ordered)::bigint AS total_qty_ordered,
        sum(qty_fulfilled)::bigint AS total_qty_fulfilled,
        sum(qty_backordered)::bigint AS total_qty_backordered,
        avg(fulfillment_rate) AS avg_fulfillment_rate,
        count(DISTINCT sku) AS distinct_skus
    FROM silver_order_lines
    WHERE order_id = o.order_id
    GROUP BY order_id
) AS lines ON true
LEFT JOIN LATERAL (
    SELECT
        min(ship_date) AS first_ship_date,
        sum(shipping_cost) AS total_shipping_cost,
        bool_or(is_on_time) AS was_on_time,
        sum(delay_days)::bigint AS total_delay_days,
        count(*) AS num_shipments
    FROM silver_shipments
    WHERE order_id = o.order_id
    GROUP BY order_id
) AS shipments ON true
