WITH judged (tbl, row_key, broken) AS (
    SELECT
        'gold_fact_orders',
        order_id::varchar,
        [
            if(order_value < 0, 'no_negative_order_value', NULL),
            if(avg_fulfillment_rate NOT BETWEEN 0 AND 1, 'fulfillment_rate_range', NULL),
            if(customer_id IS NULL, 'no_null_customer_id', NULL),
            if(date_key IS NULL, 'no_null_date_key', NULL),
            if(date_key NOT BETWEEN 10000000 AND 99999999, 'date_key_format', NULL),
            if(
                customer_id IN (SELECT customer_id FROM gold_dim_customer),
                NULL,
                'referential_integrity_customer'
            ),
            if(date_key IN (SELECT date_key FROM gold_dim_date), NULL, 'referential_integrity_date')
        ]
    FROM gold_fact_orders
    UNION ALL
    SELECT 'gold_fact_inventory', inventory_id::varchar, ['no_negative_inventory_value']
    FROM gold_fact_inventory
    WHERE inventory_value < 0
    UNION ALL
    SELECT 'gold_kpi_supplier', perf_id, ['supplier_score_range']
    FROM gold_kpi_supplier
    WHERE composite_score NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT 'gold_fact_labor', shift_id::varchar, ['positive_labor_cost']
    FROM gold_fact_labor
    WHERE labor_cost <= 0
)
SELECT *
FROM (SELECT unnest(broken) AS rule, tbl, row_key FROM judged)
WHERE rule IS NOT NULL
