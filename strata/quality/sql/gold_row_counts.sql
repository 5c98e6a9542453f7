SELECT 'gold_fact_orders' AS tbl, count(*) AS "rows" FROM gold_fact_orders
UNION ALL SELECT 'gold_fact_inventory', count(*) FROM gold_fact_inventory
UNION ALL SELECT 'gold_fact_shipments', count(*) FROM gold_fact_shipments
UNION ALL SELECT 'gold_fact_labor', count(*) FROM gold_fact_labor
UNION ALL SELECT 'gold_fact_dock', count(*) FROM gold_fact_dock
UNION ALL SELECT 'gold_kpi_supplier', count(*) FROM gold_kpi_supplier
UNION ALL SELECT 'gold_kpi_returns', count(*) FROM gold_kpi_returns
UNION ALL SELECT 'gold_kpi_iot_summary', count(*) FROM gold_kpi_iot_summary
UNION ALL SELECT 'gold_dim_date', count(*) FROM gold_dim_date
UNION ALL SELECT 'gold_dim_customer', count(*) FROM gold_dim_customer
UNION ALL SELECT 'gold_dim_product', count(*) FROM gold_dim_product
UNION ALL SELECT 'gold_dim_warehouse', count(*) FROM gold_dim_warehouse
