SELECT
    return_id, order_id, sku, product_name, category, qty_returned, refund_amount, return_date,
    left(return_date::varchar, 7) AS return_month,
    year(return_date)::int AS return_year,
    reason_code, reason_group, condition, disposition, is_resellable, days_to_restock, unit_cost,
    if(NOT is_resellable, qty_returned * unit_cost, 0) AS loss_amount
FROM silver_returns
LEFT JOIN silver_products USING (sku)
