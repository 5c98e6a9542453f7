-- The gate right after a load, when only an empty table can be stale.
WITH checks AS (
    SELECT 'Row Count Checks' AS check_type, status FROM row_count_checks
    UNION ALL
    SELECT 'Business Rule Checks', status FROM business_rule_checks
    UNION ALL
    SELECT 'Freshness Checks', status
    FROM row_count_checks
    WHERE tbl IN ('gold_fact_orders', 'gold_fact_inventory', 'gold_kpi_iot_summary')
)
SELECT
    check_type,
    count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'FAIL') AS failed,
    count(*) AS total,
    (SELECT count(*) FROM checks WHERE status = 'FAIL') AS total_failures,
    if((SELECT bool_and(status = 'PASS') FROM checks), 'OK', 'WARN') AS outcome
FROM checks
GROUP BY check_type
